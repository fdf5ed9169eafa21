"""Readers for the raw formats the jobs consume: text lines (plain or
gzipped), JSON lines and headerless CSV with fixed schemas, page-view files,
adjacency lists, keyed tables and message streams."""
