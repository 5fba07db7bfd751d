"""Jobs that apply the updates and late-arriving rows that insert-only staging ignores."""
