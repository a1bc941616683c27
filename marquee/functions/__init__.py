"""Column-level rules: name normalisation and value parsing, as Spark expressions."""
