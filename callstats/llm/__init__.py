"""Preparation of training text: duplicates, token counts, packing, mixing, quality, languages."""
