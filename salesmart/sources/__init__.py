"""Readers for staged tables, databases and the daily exports."""
