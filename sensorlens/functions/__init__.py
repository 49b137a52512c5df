"""Column expressions: functions that take and return Spark columns."""
