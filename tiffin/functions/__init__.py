"""Column expressions for JSON, timestamps and monetary amounts. All of them run in the JVM."""
