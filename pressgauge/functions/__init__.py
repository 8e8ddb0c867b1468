"""JVM-native column expressions for batch and streaming jobs, and the sparse vector format."""
