"""Jobs that embed texts or work with saved embeddings."""
