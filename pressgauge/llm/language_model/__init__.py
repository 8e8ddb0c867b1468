"""Text scoring with a log-bilinear language model."""
