"""Column expressions: local time, calendar names and point-in-polygon tests."""
