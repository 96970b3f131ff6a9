"""Data sources and sinks. Paths may be on any file system accessible to Spark."""
