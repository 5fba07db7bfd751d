"""Shared storage: scratch space and tables with atomic commits."""
