"""Column expressions: built from native Spark functions so they stay inside whole-stage codegen."""
