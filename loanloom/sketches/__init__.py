"""Approximate queries using compact sketches that can be persisted and merged."""
