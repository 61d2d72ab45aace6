"""Column expressions for names, dates and sessions. All of them run in the JVM."""
