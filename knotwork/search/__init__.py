"""Vector search and the associated document graph."""
