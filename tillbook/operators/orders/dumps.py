"""Flatten full orders into records for manual inspection and downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from tillbook.functions import size_or_zero
from tillbook.functions.identifiers import UNAVAILABLE
from tillbook.operators.catalog import attach_barcode


def build_line_and_header_records(orders: DataFrame, variants: DataFrame) -> DataFrame:
    """Build one record per line, with its catalog barcode, followed by an order header record.

    Columns specific to one record type are null in the other.
    """
    headers = orders.select(
        size_or_zero("lines").cast("int").alias("record_pos"),
        lit("header").alias("record_type"),
        *(name for name in orders.columns if name != "lines"),
    )
    lines = orders.select(
        "seq", "order_id", posexplode("lines").alias("record_pos", "line")
    )
    lines = lines.select(
        "seq", "order_id", "record_pos", lit("line").alias("record_type"), "line.*"
    )
    lines = attach_barcode(lines, variants, "barcode", UNAVAILABLE)
    return headers.unionByName(lines, allowMissingColumns=True)
