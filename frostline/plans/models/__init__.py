"""Route and margin models built on raw readings, the container summary, and their data tests."""
