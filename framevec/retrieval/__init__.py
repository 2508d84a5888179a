"""Search, indexing, compression and model training over stored vectors."""
