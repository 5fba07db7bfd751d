"""Approximations and samples for queries whose exact results would require a full shuffle."""
