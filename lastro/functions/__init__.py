"""Column expressions for parsing raw values. All of them run natively in the JVM."""
