"""Approximate queries backed by sketches that are much smaller than the source feeds."""
