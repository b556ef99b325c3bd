"""Column and SQL expression builders. All expressions are evaluated in the JVM."""
