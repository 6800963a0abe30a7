"""DataFrame operators; each takes and returns DataFrames and suits ``DataFrame.transform``."""
