"""Column expressions built from native Spark functions that run in the JVM, plus batched Arrow UDF variants."""
