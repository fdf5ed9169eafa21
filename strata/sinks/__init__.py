"""Writers for job results: text lines, JSON lines, CSV, split folders and
keyed tables."""
