"""Shared corpus utilities for batches, words, vectors, tiles, connected components and training."""
