"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Spark handles partitioning, shuffling and storage;
within a task, text is processed in 1 MB batches with numpy and Arrow.

Unless documented otherwise, an operator takes a DataFrame with ``text`` (and ``doc_id`` if it
compares documents) and returns the same rows with result columns added. Input columns with the
same name as a result column are replaced; all others pass through unchanged.
"""
