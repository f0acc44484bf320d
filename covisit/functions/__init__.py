"""Column expressions for ids, JSON, vectors and words; all of them run inside the JVM."""
