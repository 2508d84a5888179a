"""Column expressions and a few NumPy image-processing routines."""
