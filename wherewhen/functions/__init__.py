"""Column expressions. All of them run in the JVM and return null on invalid input instead of raising an error."""
