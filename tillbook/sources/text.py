"""Read text files in parallel while preserving line order.

Order matters because the last line for a barcode or style takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from tillbook.functions import null_as_false
from tillbook.functions.money import or_zero
from tillbook.functions.text import count_char, ends_inside_quotes
from tillbook.operators.as_of import as_of_join
from tillbook.operators.relational import first_per_key, skew_safe_join
from tillbook.operators.running import with_preceding_aggregate, with_row_number
from tillbook.storage import empty_table, exists, materialize

LIST_LINES_SCHEMA = "seq bigint, line string"


def file_name() -> Column:
    """Return the decoded name of each row's source file."""
    # Spark URI-encodes the name, so a plus sign is literal and must not be decoded as a space.
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    """Select the lines of a batch or streaming text scan with their file and block metadata."""
    return raw_lines.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file_path"),
        file_name().alias("file_name"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a ``seq`` column ordered by file modification time, path and position in the file.

    The input must come directly from `with_file_metadata`. A task reads each block in order, so
    a cumulative sum of per-block line counts is enough; the lines themselves are not sorted.
    """
    scanned = materialize(lines.withColumn("_scanned", monotonically_increasing_id()))
    blocks = scanned.groupBy("modified_at", "file_path", "block_start").agg(
        count("*").alias("size"), F.min("_scanned").alias("first")
    )
    offsets = with_preceding_aggregate(
        blocks, "before", col("size"), order=["modified_at", "file_path", "block_start"]
    ).select(
        "file_path", "block_start", (or_zero("before") - col("first")).alias("_shift")
    )
    return (
        skew_safe_join(scanned, offsets, ["file_path", "block_start"])
        .withColumn("seq", col("_scanned") + col("_shift"))
        .drop("block_start", "_scanned", "_shift")
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` seq of each multiline record, per ``file_path``.

    Whether a line ends inside quotes can depend on whether it starts inside them. Each line thus
    preserves, toggles or resets the quote state, so the current state is derived from the latest
    reset and the number of toggles since.
    """
    window = {"groups": ["file_path"], "order": ["seq"]}
    opens_quote = col("opens")
    stays_quoted = col("stays")
    transitions = lines.filter(col("line").contains('"')).select(
        "file_path",
        "seq",
        ends_inside_quotes("line").alias("opens"),
        ends_inside_quotes(concat(lit('"'), "line")).alias("stays"),
    )
    toggle = (opens_quote & ~stays_quoted).cast("int")
    transitions = with_preceding_aggregate(
        transitions.filter(opens_quote | ~stays_quoted), "flips", toggle, **window
    )
    is_toggled = or_zero("flips") % 2 == 1
    reset = when(
        opens_quote == stays_quoted,
        struct("seq", (opens_quote != is_toggled).alias("inside")),
    )
    transitions = with_preceding_aggregate(
        transitions, "set", reset, combine=F.max, **window
    )
    starts_quoted = null_as_false(col("set.inside")) != is_toggled
    end_seq = when(starts_quoted & ~stays_quoted, col("seq"))
    reverse_window = window | {"order": [desc("seq")]}
    transitions = with_preceding_aggregate(
        transitions, "last", end_seq, combine=F.min, **reverse_window
    )
    spans = transitions.filter(opens_quote & ~starts_quoted & col("last").isNotNull())
    return spans.select("file_path", col("seq").alias("first"), "last")


def number_records(lines: DataFrame) -> DataFrame:
    """Like `number_lines`, but merge each CSV record with quoted line breaks into one row.

    Files are still split across tasks. As in other CSV readers, an opening quote is only
    recognized at the start of a field. A quote left unclosed in its file does not merge any lines.
    """
    lines = number_lines(lines)
    if lines.filter(ends_inside_quotes("line")).isEmpty():
        return lines
    spans = _find_multiline_spans(lines)
    with_spans = as_of_join(
        lines, spans, ["file_path"], time="seq", order=["first"], name="span"
    )
    is_multiline = null_as_false(col("seq") <= col("span.last"))
    record_text = array_join(
        sort_array(collect_list(struct("seq", "line")))["line"], "\n"
    )
    merged = first_per_key(
        with_spans.filter(is_multiline), ["span"], ["seq"], line=record_text
    )
    return with_spans.filter(~is_multiline).unionByName(merged).drop("span")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of a file, folder or glob, including blanks, numbered by `number_lines`."""
    return number_lines(with_file_metadata(spark.read.text(path)))


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained list as ``(seq, line)`` rows, treating a missing file as empty."""
    if not exists(spark, path):
        return empty_table(spark, LIST_LINES_SCHEMA)
    return read_lines(spark, path).select("seq", "line")


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files with LF line endings as ``(seq, file_name, line)`` records.

    Spark's CSV reader cannot split a file with quoted line breaks across tasks. Here, a line with
    an odd number of quotes starts a multiline record that ends at the next such line.
    """
    lines = number_lines(with_file_metadata(spark.read.text(list(paths), lineSep="\n")))
    columns = ["seq", "file_name", "line"]
    quote_parity = count_char("line", '"') % 2
    counted = with_preceding_aggregate(
        lines.select(columns), "odd", quote_parity, order=["seq"]
    )
    is_single_line = (quote_parity == 0) & (or_zero("odd") % 2 == 0)
    sorted_lines = sort_array(collect_list(struct("seq", "line")))
    merged = (
        counted.filter(~is_single_line)
        .groupBy("file_name", floor(or_zero("odd") / 2))
        .agg(
            F.min("seq").alias("seq"),
            array_join(sorted_lines["line"], "\n").alias("line"),
        )
    )
    return (
        counted.filter(is_single_line)
        .select(columns)
        .unionByName(merged.select(columns))
    )


def read_export_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a single- or multi-part CSV export as ``(line_no, line)``, with one header at line 0."""
    records = materialize(read_csv_records(spark, [path]))
    headers = records.groupBy("file_name").agg(F.min("seq").alias("seq"))
    duplicate_headers = headers.filter(
        col("file_name") > records.agg(F.min("file_name")).scalar()
    )
    rows = records.join(duplicate_headers, "seq", "left_anti")
    numbered = with_row_number(rows, "line_no", order=["file_name", "seq"], start=0)
    return numbered.select("line_no", "line")
