"""Near-duplicate detection: MinHash LSH candidate generation, odd-sketch filtering and exact set verification."""
