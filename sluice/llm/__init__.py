"""Training-data operators: deduplication, quality, packing, mixing and token files."""
