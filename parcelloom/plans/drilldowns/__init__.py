"""Drill-down jobs that return a report's underlying rows or apply its rules to another table."""
