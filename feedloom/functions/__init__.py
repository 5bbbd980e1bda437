"""Column expressions for text, places, accounts and time. All of them run inside the JVM."""
