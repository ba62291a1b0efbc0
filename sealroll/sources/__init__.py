"""Reading source tables and landed files, and writing tables."""
