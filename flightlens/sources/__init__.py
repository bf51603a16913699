"""Input sources: tables with declared schemas, and directory trees of CSV extracts."""
