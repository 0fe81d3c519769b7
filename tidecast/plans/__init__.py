"""Jobs: each reads the raw tables of a dataset folder and returns its result DataFrame."""
