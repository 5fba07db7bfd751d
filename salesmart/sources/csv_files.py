"""Split CSV files into raw records with strict quote handling, reading each file in parallel.

Spark's CSV reader repairs malformed quoting, and reads a file in a single task in multiline mode.
This module reads files as lines of text instead. A line that could lie entirely inside a quoted
field leaves the quote state unchanged; any other is an *event*, which opens a field, closes one or
does neither. Each input split is scanned independently and aggregated into one summary row, and
those rows propagate the quote state across splits.

A line that opens a field is merged with the following lines only if the next event closes the field
properly. Otherwise each line remains a separate record, so an unclosed quote does not consume later
records and is preserved for the parser to reject.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.csv_fields import matches_quote_state
from salesmart.storage import files
from salesmart.storage.scratch import materialize

_SPLIT_KEY = ["file", "split"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_IS_EMPTY = r"text IN ('', '\r')"


def read_raw_records(
    spark: SparkSession,
    paths: Sequence[str],
    build_metadata: Callable[[DataFrame], Column],
) -> DataFrame:
    """Return each record's ``csv_text``, last ``line`` number and file metadata.

    ``build_metadata`` returns that metadata as a struct, given a DataFrame with the ``file`` path,
    ``header`` line, ``modified`` time and ``file_number`` (zero-based, in modification time order).
    Records end at LF or CRLF outside quotes; quoted line breaks are preserved, and empty lines
    between records are skipped.
    """
    lines = materialize(_scan_lines(spark, paths))
    splits = materialize(_resolve_split_states(lines))
    splits = splits.withColumn("origin", build_metadata(splits))
    in_quotes = "(coalesce({0}.reset, starts_open) + coalesce({0}.flips, 0)) % 2 = 1"
    numbered_lines = lines.join(splits, _SPLIT_KEY).selectExpr(
        "origin",
        "text",
        "lines_before + line AS line",
        "lines_before + line = header_line AS is_header",
        f"""CASE WHEN closes AND {in_quotes.format("before")} THEN lines_before + line
                 WHEN NOT {in_quotes.format("after")} THEN NULL
                 WHEN next_event IS NULL THEN closed_at
                 WHEN next_event.closes THEN lines_before + next_event.line END AS last_line""",
    )
    numbered_lines = numbered_lines.where("NOT is_header")
    concat_expr = (
        "array_join(array_sort(collect_list(struct(line, text))).text, '\\n') AS text"
    )
    fragments = numbered_lines.where("last_line IS NOT NULL")
    multiline_records = fragments.groupBy("origin", "last_line").agg(
        F.expr(concat_expr)
    )
    strip_cr_expr = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    return (
        numbered_lines.where(f"last_line IS NULL AND NOT {_IS_EMPTY}")
        .select("origin", "line", "text")
        .union(multiline_records)
        .selectExpr("origin.*", "line", f"{strip_cr_expr} AS csv_text")
    )


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every line, with the split-local quote state ``before`` and ``after`` it.

    A line that could both open and close a field flips the state; every other event resets it.
    The state is open if ``reset`` plus the running count of ``flips`` is odd.
    """
    lines = spark.read.text([files.escape_glob(path) for path in paths], lineSep="\n")
    split_window = "OVER (PARTITION BY file, split ORDER BY place)"
    return (
        lines.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "_metadata.file_modification_time AS modified",
            "monotonically_increasing_id() AS place",
            "value AS text",
            f"NOT {matches_quote_state('value', starts_open=True, ends_open=True)} AS is_event",
            f"{matches_quote_state('value', starts_open=False, ends_open=True)} AS opens",
            f"{matches_quote_state('value', starts_open=True, ends_open=False)} AS closes",
        )
        .selectExpr(
            "*",
            f"row_number() {split_window} AS line",
            f"count_if(opens AND closes) {split_window} AS flips",
        )
        .selectExpr(
            "*",
            f"""last(if(is_event AND NOT (opens AND closes), int(opens) + flips, NULL), true)
                {split_window} AS reset""",
        )
        .selectExpr(
            *_SPLIT_KEY,
            "modified",
            "line",
            "text",
            "is_event",
            "closes",
            "struct(reset, flips) AS after",
            f"lag(struct(reset, flips)) {split_window} AS before",
            f"""last(if(is_event, struct(line, closes), NULL), true)
                OVER (PARTITION BY file, split ORDER BY place DESC {_PRECEDING_ROWS_FRAME}) AS next_event""",
        )
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split ``starts_open``, and which line closes a field it leaves open.

    The window functions process only one row per split.
    """
    agg_exprs = [
        "max(modified) AS modified",
        "count(*) AS lines",
        "max_by(after, line) AS after",
        "min(struct(line, closes)) FILTER (WHERE is_event) AS event",
        f"min(struct(line, text)) FILTER (WHERE NOT {_IS_EMPTY}) AS top",
    ]
    preceding_window = (
        f"OVER (PARTITION BY file ORDER BY split {_PRECEDING_ROWS_FRAME})"
    )
    following_window = (
        f"OVER (PARTITION BY file ORDER BY split DESC {_PRECEDING_ROWS_FRAME})"
    )
    closing_line = "int(event.closes) * (lines_before + event.line)"
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            "dense_rank() OVER (ORDER BY modified, file) - 1 AS file_number",
        )
        .selectExpr(
            "*",
            f"coalesce(sum(lines) {preceding_window}, 0) AS lines_before",
            f"coalesce(sum(after.flips) {preceding_window}, 0) AS flips_before",
        )
        .selectExpr(
            *_SPLIT_KEY,
            "modified",
            "file_number",
            "lines_before",
            f"""coalesce(last(after.reset + flips_before, true) {preceding_window}, 0) + flips_before
                AS starts_open""",
            f"last({closing_line}, true) {following_window} AS closed_at",
            "min(lines_before + top.line) OVER (PARTITION BY file) AS header_line",
            "min_by(top.text, lines_before + top.line) OVER (PARTITION BY file) AS header",
        )
        .withColumn("closed_at", F.expr("nullif(closed_at, 0)"))
    )
