"""Normalisation of names and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(name: Column | str) -> Column:
    """Lowercase, collapse repeated spaces and trim. Accents and punctuation are preserved."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")
