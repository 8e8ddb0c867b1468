"""Byte-level BPE tokenizer: encode text to token ids and decode them, using a merge ranks file."""
