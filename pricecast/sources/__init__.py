"""Reading, typing and writing the raw tables."""
