"""Deduplication: remove near-duplicate documents and later occurrences of repeated line sequences."""
