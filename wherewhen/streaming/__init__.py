"""Streaming jobs that update tables incrementally as data arrives.

Each job stores its tables and checkpoint in one directory. Restarting from the same directory after a
shutdown or crash neither loses nor duplicates data. Late-arriving rows are never dropped.
"""
