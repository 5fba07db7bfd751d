"""Structured Streaming versions of the staging and mart jobs.

Each job is a ``StreamJob`` that stores its tables and checkpoint under one ``root``. Use ``follow``
to ingest files from a landing folder, or use its ``reader`` and ``writer`` with any other source.
``result`` reads the stored output. Processing is exactly-once across restarts on the same root.

The ``stream_*`` functions replay stored rows through a job, restarting it for every increment
(micro-batch).
"""
