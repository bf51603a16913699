"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document."""
