"""Column expressions. All run in the JVM and return null on unparseable input instead of raising."""
