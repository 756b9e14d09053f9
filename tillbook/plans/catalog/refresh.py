"""Refresh the catalog and index used by the stock and cost jobs from landed product pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.catalog import merge_catalog
from tillbook.operators.frames import conform_to_schema
from tillbook.operators.relational import skew_safe_join
from tillbook.plans.defaults import RUN_AT
from tillbook.schemas import CATALOG_VARIANTS_SCHEMA
from tillbook.sinks.barcode_index import refresh_index
from tillbook.sinks.page_intake import ingest_pages
from tillbook.sinks.run import Run
from tillbook.sources import product_pages
from tillbook.sources.landed import explode_page_records, get_usable_pages
from tillbook.sources.tables import Tables
from tillbook.storage import materialize

_CATALOG_FILE = "catalog_variants.parquet"
_PAGE_SHAPES = (product_pages.GRAPHQL_PRODUCTS, product_pages.REST_PRODUCTS)


def _load_incoming_variants(
    run: Run, tables: Tables, folder: str | None, strict: bool
) -> DataFrame:
    """Load the latest listing per variant from usable pages, quarantining rows missing an id."""
    files = tables.landed_kinds([shape.kind for shape in _PAGE_SHAPES], folder)
    pages = (
        get_usable_pages(ingest_pages(run, files, shape, strict))
        for shape in _PAGE_SHAPES
    )
    records = explode_page_records(product_pages.build_variant_pages(*pages))
    listings = materialize(product_pages.parse_variant_listings(records))
    latest = product_pages.deduplicate_variants(listings).drop("listings")
    has_null_id = col("product_id").isNull() | col("inventory_item_id").isNull()
    missing_variant_id = listings.filter(col("variant_id").isNull())
    run.table(
        "quarantine/without_id",
        missing_variant_id.unionByName(latest.filter(has_null_id)),
    )
    return latest.filter(~has_null_id)


def catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    catalog_path: str | None = None,
    index_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge landed product pages into the catalog, then refresh the barcode index.

    ``folder`` holds saved pages in ``products_graphql`` or ``products_rest``. If ``catalog_path``
    is omitted, the merge starts from the previous run's catalog, or from the stored table on the
    first run.
    """
    tables = Tables(spark, data_dir)
    run = Run.at(spark, out, "catalog_refresh", run_at)
    run.claim(data_dir, folder, catalog_path, index_path)
    existing = tables.read(
        "catalog_variants", catalog_path or run.earlier(_CATALOG_FILE)
    )
    merged = merge_catalog(
        existing, _load_incoming_variants(run, tables, folder, strict)
    )
    catalog = run.table(
        _CATALOG_FILE,
        conform_to_schema(
            merged, CATALOG_VARIANTS_SCHEMA, "action", "previous_barcode"
        ),
    )
    index = refresh_index(run, tables, index_path, catalog).filter(
        col("change") != "kept"
    )
    items = index.select("barcode", col("inventory_item_id").alias("indexed_item_id"))
    return skew_safe_join(catalog, items, ["barcode"], "left").select(
        "variant_id",
        "action",
        "product_id",
        "inventory_item_id",
        "sku",
        "barcode",
        "inventory_quantity",
        "available_for_sale",
        "previous_barcode",
        "indexed_item_id",
    )
