"""Column-expression builders. Everything here compiles to native Spark expressions."""
