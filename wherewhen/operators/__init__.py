"""DataFrame transformations: functions that take and return DataFrames."""
