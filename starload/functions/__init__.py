"""Column expressions for text, dates and money. All of them run inside the JVM."""
