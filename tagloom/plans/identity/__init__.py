"""Identity resolution: linking cookies that belong to the same person."""
