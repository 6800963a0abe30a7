"""Input schemas, table readers, catalog conformance and stored outputs."""
