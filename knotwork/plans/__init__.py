"""Query plan patterns that keep operators scalable: lineage truncation, row numbering, top-k and skew joins."""
