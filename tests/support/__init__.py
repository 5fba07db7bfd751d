"""Shared test data builders, plain-Python reference models and comparison helpers."""

import pytest
