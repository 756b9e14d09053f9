"""Jobs that index, search and audit catalog barcodes."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators import catalog
from tillbook.operators.lists import parse_entries
from tillbook.plans.defaults import RUN_AT
from tillbook.sinks.barcode_index import refresh_index
from tillbook.sinks.files import CsvLayout
from tillbook.sinks.run import Run
from tillbook.sources.tables import Tables
from tillbook.storage import materialize

log = logging.getLogger(__name__)


def barcode_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    index_path: str | None = None,
) -> DataFrame:
    """Upsert the catalog into the barcode index without deleting any entries."""
    run = Run.at(spark, out, "barcode_index_refresh", run_at)
    run.claim(data_dir, index_path)
    return refresh_index(run, Tables(spark, data_dir), index_path)


def barcode_census(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """List and count the catalog's distinct barcodes."""
    barcodes = materialize(
        catalog.count_barcodes(Tables(spark, data_dir)["catalog_variants"])
    )
    run = Run.at(spark, out, "barcode_census", run_at)
    run.claim(data_dir)
    run.csv("barcodes.csv", barcodes, CsvLayout({"barcode": "Barcode"}))
    total = barcodes.count()
    log.info("the catalog has %d distinct barcodes", total)
    return barcodes.withColumn("total_barcodes", lit(total).cast("bigint"))


def barcode_search(
    spark: SparkSession, data_dir: str, *, barcodes: Sequence[str] = ()
) -> DataFrame:
    """Look up the first product and variant for each barcode, defaulting to the stored list."""
    tables = Tables(spark, data_dir)
    requested = parse_entries(
        tables.control_list("barcode_lookups", given=barcodes), "barcode"
    )
    return catalog.find_by_barcode(tables["catalog_variants"], requested)


def product_variant_list(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    product_ids: Sequence[str] = (),
) -> DataFrame:
    """List variant ids and barcodes for ``product_ids``, defaulting to the stored list.

    Products that have no variants are saved as ``not_found``.
    """
    tables = Tables(spark, data_dir)
    requested = parse_entries(
        tables.control_list("product_ids", given=product_ids), "product_id"
    )
    run = Run.at(spark, out, "product_variant_list", run_at)
    run.claim(data_dir, product_ids)
    variants = run.table(
        "variants", catalog.get_product_variants(tables["catalog_variants"], requested)
    )
    layout = CsvLayout({"variant_id": "Variant ID", "barcode": "Barcode"}, ["seq"])
    run.csv("variants.csv", variants, layout)
    matched = variants.filter(col("variant_pos") == 0)
    run.table("not_found", requested.join(matched, "product_id", "left_anti"))
    return variants.select("variant_id", "product_id", "variant_pos", "barcode")


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and padded barcodes, which cause the stock jobs to update the wrong item."""
    return catalog.find_barcode_conflicts(Tables(spark, data_dir)["catalog_variants"])


def linked_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by shared barcodes, so relisted ones can be cleaned up together."""
    return catalog.group_linked_products(Tables(spark, data_dir)["catalog_variants"])
