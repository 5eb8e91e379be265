"""End-to-end jobs: each reads the input tables of a data folder and returns its result."""
