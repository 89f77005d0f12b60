"""Tables maintained incrementally by processing only the new daily partitions of a feed.

Updates are idempotent, and partitions may be applied in any order or batching with the same result.
"""
