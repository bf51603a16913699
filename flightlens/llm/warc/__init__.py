"""Zstandard-compressed WARC files (``.warc.zst``): a dictionary in a skippable frame, then one frame per record."""
