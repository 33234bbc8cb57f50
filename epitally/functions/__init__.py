"""Column expressions for text, dates, statuses and spelling. All of them run inside the JVM."""
