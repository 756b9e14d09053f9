"""Analyse feed barcodes that are missing from the storefront catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    sequence,
    when,
    xxhash64,
)

from tillbook.functions.text import strip
from tillbook.operators.catalog import filter_barcoded_variants
from tillbook.operators.stock.feed import valid_rows
from tillbook.operators.stock.sync import get_barcode_item_pairs
from tillbook.storage import materialize


def count_unknown_barcodes(feed: DataFrame, variants: DataFrame) -> DataFrame:
    """Count valid rows per unknown barcode as ``feed_rows``, including the empty barcode."""
    counts = valid_rows(feed).groupBy("barcode").agg(count("*").alias("feed_rows"))
    known_barcodes = get_barcode_item_pairs(variants).select("barcode").distinct()
    return materialize(counts.join(known_barcodes, "barcode", "left_anti"))


def filter_frequent_barcodes(unknown_counts: DataFrame, min_share: float) -> DataFrame:
    """Keep barcodes from `count_unknown_barcodes` with at least ``min_share`` of unmatched rows."""
    total_rows = unknown_counts.agg(F.sum("feed_rows")).scalar()
    return unknown_counts.select(
        "barcode",
        col("feed_rows").alias("estimated_rows"),
        total_rows.alias("unknown_rows"),
    ).filter(col("estimated_rows") / col("unknown_rows") >= min_share)


def _max_barcode_length(df: DataFrame) -> Column:
    return df.agg(F.max(length("barcode"))).scalar()


def _explode_char_deletions(
    df: DataFrame, text_col: str, position_col: str
) -> DataFrame:
    """Explode into hashes of the original text (position 0) and each single-character deletion."""
    position = col(position_col)
    shortened = when(position == 0, col(text_col)).otherwise(
        overlay(text_col, lit(""), position, lit(1))
    )
    exploded = df.withColumn(position_col, explode(sequence(lit(0), length(text_col))))
    return exploded.withColumn("_rest", xxhash64(shortened))


def suggest_barcodes(unknown_counts: DataFrame, variants: DataFrame) -> DataFrame:
    """Match `count_unknown_barcodes` output to trimmed catalog barcodes within edit distance 1.

    Two strings are one edit apart exactly when deleting a character from one, or from the same
    position in both, makes them equal. An equi-join on these deletions therefore finds every
    match without comparing other pairs, even if all barcodes share a long prefix.
    """
    catalog = (
        filter_barcoded_variants(variants)
        .groupBy(strip("barcode").alias("candidate"))
        .agg(min_by("variant_id", "seq").alias("variant_id"))
    )
    # Skip strings too long to match anything on the other side, as they are costly to explode.
    eligible = unknown_counts.filter(
        length("barcode").between(1, _max_barcode_length(variants) + 1)
    )
    catalog = catalog.filter(
        length("candidate") <= _max_barcode_length(unknown_counts) + 1
    )
    barcode_pos = col("cut_here")
    candidate_pos = col("cut_there")
    distance = levenshtein("barcode", "candidate", 1)
    return (
        _explode_char_deletions(eligible, "barcode", "cut_here")
        .join(_explode_char_deletions(catalog, "candidate", "cut_there"), "_rest")
        .filter(
            (barcode_pos == candidate_pos) | (barcode_pos == 0) | (candidate_pos == 0)
        )
        .select(
            "barcode",
            "candidate",
            distance.alias("distance"),
            "feed_rows",
            "variant_id",
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
