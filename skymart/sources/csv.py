"""Readers for CSV files with headers.

Fields are read as strings and mapped by header name. A typed schema would map them by position and turn invalid values
into nulls before they could be counted. Lines are parsed strictly, because Spark's own parser drops extra fields
and lets an unmatched quote consume the rest of a file.
"""

from __future__ import annotations

import csv
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skymart.functions.csv_lines import split_line
from skymart.operators.numbering import id_blocks, running_total
from skymart.sources.scratch import materialize

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A quoted field that spans more lines than this is treated as an unclosed quote.
MAX_LINES_PER_ROW = 10_000

SPLIT_COLUMNS = ["_file", "_split"]

_QUOTE_PARITY_EXPR = """(octet_length(line) - octet_length(replace(line, '"'))) % 2"""


class MalformedCsv(ValueError):
    """Raised when the record boundaries or column mapping of CSV files cannot be determined."""


def scan_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a file, directory or glob as string columns, plus ``broken`` and ``read_at`` (for ``with_file_positions``).

    All files must have the same header; a mismatch fails the read instead of misaligning columns. Duplicate header
    names resolve to the first occurrence. Empty fields and missing trailing fields are null. A line with bad
    quoting or too many fields has every field set to null, with its ``fault`` and raw text in ``broken``.

    ``multiline`` allows line breaks inside quoted fields. Bad quoting then raises ``MalformedCsv``, since it may hide
    any number of records. In both modes, a large file is read in parallel.
    """
    header, has_open_quotes = _inspect_csv(
        spark.read.text(path).toDF("line"), multiline
    )
    if has_open_quotes:
        return _parse_csv_lines(_read_multiline_records(spark, path, header), header)
    # With a delimiter that never occurs in the data, Spark's parser only validates and skips each file's header.
    line_reader = spark.read.options(
        **CSV_OPTIONS, sep=uuid4().hex, quote="", enforceSchema=False
    )
    column = _quote_identifier(header or "line")
    lines = line_reader.schema(f"{column} string").csv(path)
    return _parse_csv_lines(
        lines.select(col(column).alias("line"), _read_position().alias("read_at")),
        header,
    )


def _inspect_csv(raw_lines: DataFrame, multiline: bool) -> tuple[str, bool]:
    """Return the header and, with ``multiline``, whether any line has unbalanced quotes. Scans once if none does."""
    lines = raw_lines.where("trim(line) != ''")
    header = None
    has_open_quotes = False
    if multiline:
        is_unbalanced = f"contains(line, '\"') and {_QUOTE_PARITY_EXPR} = 1"
        # At least one of any two matching lines has unbalanced quotes, so a task can stop after two.
        candidates = lines.where(
            f"monotonically_increasing_id() = 0 or {is_unbalanced}"
        ).limit(2)
        header, has_open_quotes = candidates.selectExpr(
            "first(line)", f"count_if({is_unbalanced}) > 0"
        ).first()
    if header is None or has_open_quotes:
        first_row = lines.first()
        header = first_row.line if first_row else ""
    return header, has_open_quotes


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _parse_csv_lines(lines: DataFrame, header: str) -> DataFrame:
    names = next(csv.reader([header]))
    index_by_name = {"": None, "broken": None, "read_at": None}
    for index, name in enumerate(names):
        index_by_name.setdefault(name.lower(), index)
    parsed = lines.select("read_at", "line", split_line(col("line")).alias("cells"))
    is_valid = f"array_size(cells) <= {len(names)}"
    return parsed.selectExpr(
        *(
            f"if({is_valid}, nullif(get(cells, {index}), ''), null) as {_quote_identifier(names[index])}"
            for index in index_by_name.values()
            if index is not None
        ),
        f"if({is_valid}, null, struct(if(cells is null, 'bad_quoting', 'too_many_cells') as fault, line)) as broken",
        "read_at",
    )


def _read_multiline_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read data records that may contain quoted line breaks, i.e. breaks preceded by an odd number of quotes."""
    lines = scan_lines(spark, path, line_end="\n")
    blocks = id_blocks("line_no", dense=True)
    lines = materialize(
        running_total(
            lines,
            "odd_lines",
            expr(_QUOTE_PARITY_EXPR),
            ["line_no"],
            blocks,
            ["file_name"],
        )
    )
    is_fragment = expr(f"odd_lines % 2 = 1 or {_QUOTE_PARITY_EXPR} = 1")
    fragments = lines.where(is_fragment).groupBy(
        "file_name", expr("(odd_lines + 1) div 2")
    )
    start_line = F.min("line_no").alias("line_no")
    is_closed = expr(
        f"max(odd_lines) % 2 = 0 and count(*) <= {MAX_LINES_PER_ROW} as closed"
    )
    _refuse(
        fragments.agg(start_line, is_closed).where("not closed"),
        "has a quote that is not closed",
    )

    reassembled = fragments.agg(
        start_line,
        expr(
            r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') line"
        ),
    )
    columns = "file_name", "line_no", r"regexp_replace(line, '\r\\z', '') as line"
    reassembled = materialize(reassembled.selectExpr(*columns))
    _refuse(reassembled.where(split_line(col("line")).isNull()), "has a stray quote")

    records = (
        lines.where(~is_fragment)
        .selectExpr(*columns)
        .where("trim(line) != ''")
        .union(reassembled)
    )
    headers = records.groupBy("file_name").agg(
        expr("min(struct(line_no, line)) as first")
    )
    headers = materialize(headers.select("file_name", "first.*"))
    _refuse(
        headers.where(col("line") != header), "is unlike the header of the other files"
    )
    ordered = records.join(headers, ["file_name", "line_no"], "left_anti").orderBy(
        "file_name", "line_no"
    )
    read_at = "struct('' as file, bigint(spark_partition_id()) as split, monotonically_increasing_id() as serial)"
    return ordered.selectExpr("line", f"{read_at} as read_at")


def _refuse(invalid_lines: DataFrame, reason: str) -> None:
    if (
        first_row := invalid_lines.select("file_name", "line_no")
        .orderBy("file_name", "line_no")
        .first()
    ):
        raise MalformedCsv(
            f"Line {first_row.line_no + 1} of {first_row.file_name} {reason}"
        )


def scan_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (zero-based) and ``line``, for files whose headers differ."""
    lines = spark.read.text(path, lineSep=line_end).select(
        col("value").alias("line"), _read_position().alias("read_at")
    )
    with_file_name = materialize(lines).withColumn("file_name", col("read_at.file"))
    return with_file_positions(with_file_name, "line_no", per_file=True).select(
        "file_name", "line_no", "line"
    )


def _read_position() -> Column:
    return expr(
        "struct(_metadata.file_path as file, _metadata.file_block_start as split, "
        "monotonically_increasing_id() as serial)"
    )


def with_split_columns(df: DataFrame) -> DataFrame:
    """Add ``SPLIT_COLUMNS``, which identify each row's input split (a contiguous file range read by one task)."""
    return df.withColumns(
        dict(zip(SPLIT_COLUMNS, (col("read_at.file"), col("read_at.split"))))
    )


def split_index_offset(
    sequence_col: str, per_file: bool = False, size: str | None = None
) -> Column:
    """Return the offset that converts each split's consecutive sequence numbers to a zero-based index across splits.

    Use on rows grouped by ``SPLIT_COLUMNS``. For pre-aggregated input, ``size`` names the row count column and
    ``sequence_col`` holds the lowest sequence number of the aggregated rows.
    """
    row_count = F.sum(size) if size else count(sequence_col)
    # The window sees only one row per split, which is no more than Spark itself holds to plan the read.
    window = (Window.partitionBy("_file") if per_file else Window).orderBy(
        *SPLIT_COLUMNS
    )
    return F.sum(row_count).over(window) - row_count - F.min(sequence_col)


def with_file_positions(
    df: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Replace ``read_at`` with each row's zero-based position in file order, with files ordered by path.

    A task numbers the rows of a file split consecutively, so one offset per split is enough and no sort of the rows
    is needed. ``df`` must be unfiltered and materialized, because a second read could be split differently.
    """
    with_splits = with_split_columns(df)
    offsets = with_splits.groupBy(*SPLIT_COLUMNS).agg(
        split_index_offset("read_at.serial", per_file).alias("_shift")
    )
    indexed = with_splits.join(materialize(offsets), SPLIT_COLUMNS).withColumn(
        output_col, expr("read_at.serial + _shift")
    )
    return indexed.drop(*SPLIT_COLUMNS, "_shift", "read_at")
