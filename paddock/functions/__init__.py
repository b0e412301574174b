"""Column-level helpers: pure Column -> Column builders over Spark built-ins."""
