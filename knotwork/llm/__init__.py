"""Text preparation for language model training: filtering, deduplication, extraction, archives and packing."""
