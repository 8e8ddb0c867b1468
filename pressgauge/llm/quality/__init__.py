"""Rule-based and classifier-based text quality filtering."""
