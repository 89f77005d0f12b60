"""Bronze (raw) layer: reproducible batches of the five feeds, at any scale."""
