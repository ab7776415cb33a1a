"""Column expressions for text, cell values, file names and JSON; all run inside the JVM."""
