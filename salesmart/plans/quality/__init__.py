"""Data quality checks for raw exports, staged tables and rows excluded from the marts."""
