"""Named jobs: each reads the input tables of a data folder and returns one result."""
