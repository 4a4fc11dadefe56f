"""Column expressions for parsing, casting and keyword matching. All of them run natively in the JVM."""
