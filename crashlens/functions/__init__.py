"""Column expressions shared by the analyses; all are built-in Spark expressions (JVM side)."""
