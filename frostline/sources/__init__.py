"""I/O for input tables, topics, output directories and shared scratch space."""
