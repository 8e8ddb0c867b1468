"""Utilities for reading input tables and persisting results to shared storage."""
