"""Token id storage using patched frame-of-reference (PFOR) blocks."""
