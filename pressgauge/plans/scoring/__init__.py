"""Jobs that apply, evaluate and explain saved models."""
