"""Ingest landed API pages.

Throttled pages are skipped and invalid ones are saved as ``quarantine``. With ``strict``, an
invalid page also fails the run. When given a ``folder`` of saved pages, a job reads it instead of
the ``landed_files`` table. Each load's ``seq`` continues from the stored table and all previous
loads into its output folder, so their tables can be read together.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, isnull

from tillbook.functions import size_or_zero
from tillbook.functions.money import to_money, total
from tillbook.operators.frames import named
from tillbook.operators.orders import amounts
from tillbook.plans.defaults import RUN_AT
from tillbook.sinks.files import CsvLayout
from tillbook.sinks.order_table import OrderTable
from tillbook.sinks.page_intake import quarantine_pages, ingest_pages
from tillbook.sinks.run import Run
from tillbook.sources import landed, raw_records
from tillbook.sources.order_pages import (
    GRAPHQL_ORDERS,
    REST_ORDERS,
    parse_graphql_orders,
    parse_rest_orders,
)
from tillbook.sources.payment_pages import (
    BALANCE_PAGES,
    PAYOUT_PAGES,
    parse_latest_payouts,
    parse_latest_txns,
)
from tillbook.sources.product_pages import (
    GRAPHQL_PRODUCTS,
    REST_PRODUCTS,
    deduplicate_variants,
    parse_variant_listings,
    build_variant_pages,
)
from tillbook.sources.refund_documents import (
    REFUND_DOCUMENTS,
    parse_latest_refunds,
    get_documents_missing_order_id,
)
from tillbook.sources.tables import Tables
from tillbook.storage import materialize

_PAGE_SHAPES = (
    GRAPHQL_ORDERS,
    REST_ORDERS,
    GRAPHQL_PRODUCTS,
    REST_PRODUCTS,
    PAYOUT_PAGES,
    BALANCE_PAGES,
    REFUND_DOCUMENTS,
)


def _load_pages(
    run: Run,
    data_dir: str,
    shape: landed.PageShape,
    strict: bool,
    folder: str | None = None,
) -> DataFrame:
    return ingest_pages(
        run, Tables(run.spark, data_dir).landed(shape.kind, folder), shape, strict
    )


def _extract_records(
    run: Run, data_dir: str, table: str, load_pages: Callable[[], DataFrame]
) -> DataFrame:
    """Explode pages into records, assigning ``seq`` values after those in the stored table."""
    decoded, last_seq = run.together(
        load_pages, partial(Tables(run.spark, data_dir).last_seq, table)
    )
    return landed.explode_page_records(decoded, partial(run.reserve, after=last_seq))


def landed_page_check(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    strict: bool = False,
) -> DataFrame:
    """Classify every landed page as usable, throttled, failed, undecodable or missing data."""
    files = Tables(spark, data_dir)["landed_files"]
    page_dfs = (
        landed.count_records(landed.decode_pages(files, shape.untyped()))
        for shape in _PAGE_SHAPES
    )
    pages = materialize(reduce(DataFrame.unionByName, page_dfs))
    run = Run.at(spark, out, "landed_page_check", run_at)
    run.claim(data_dir)
    quarantine_pages(run, "quarantine", pages, strict)
    return pages.select("file_id", "kind", "verdict", "records")


def _compute_control_totals(orders: DataFrame) -> DataFrame:
    """Add counts and sums for reconciling loaded orders against their source pages."""
    return orders.withColumns(
        {
            "tag_count": size_or_zero("tags"),
            "line_count": size_or_zero("lines"),
            "missing_variants": size_or_zero(F.filter("lines.variant", isnull)),
            "units": total("lines.quantity", kind="bigint"),
            "current_units": total("lines.current_quantity", kind="bigint"),
            "line_tax": total("lines", amounts.line_tax),
            "line_discounts": total("lines", amounts.line_discounts),
            "duties": total("lines.duties", total),
            "shipping_tax": amounts.shipping_tax(),
            "fees": total("transactions.fees", total),
        }
    )


def order_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load GraphQL order pages into the nested order table, and return control totals.

    Throttled pages are skipped, even if they contain orders.
    """
    run = Run.at(spark, out, "order_pages_ingest", run_at)
    run.claim(data_dir, folder)
    load_pages = partial(_load_pages, run, data_dir, GRAPHQL_ORDERS, strict, folder)
    records = _extract_records(
        run, data_dir, "shop_orders", lambda: landed.get_usable_pages(load_pages())
    )
    return _compute_control_totals(
        run.table("shop_orders.parquet", parse_graphql_orders(records))
    ).select(
        "file_id",
        "record_pos",
        "order_id",
        "name",
        "created_at",
        "financial_status",
        "fulfillment_status",
        "currency",
        "subtotal",
        "total_tax",
        "total_shipping",
        "tag_count",
        "line_count",
        "missing_variants",
        "current_units",
        "line_tax",
        "line_discounts",
        "duties",
        "shipping_tax",
        "fees",
    )


def rest_orders_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load REST order pages into the same nested order table, and return control totals."""
    run = Run.at(spark, out, "rest_orders_ingest", run_at)
    run.claim(data_dir, folder)
    load_pages = partial(_load_pages, run, data_dir, REST_ORDERS, strict, folder)
    records = _extract_records(run, data_dir, "shop_orders", load_pages)
    return _compute_control_totals(
        run.table("shop_orders.parquet", parse_rest_orders(records))
    ).select(
        "file_id",
        "record_pos",
        "order_id",
        "name",
        "created_at",
        "created_date",
        "cancelled_at",
        "financial_status",
        "fulfillment_status",
        "currency",
        "tags_raw",
        "tag_count",
        "subtotal",
        "line_count",
        "units",
        "line_tax",
        "line_discounts",
        "duties",
        "total_shipping",
        "shipping_tax",
    )


def order_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert landed order pages into the order table. Stale pages never overwrite newer data.

    The output folder's order table accumulates all loads, and only changed days are rewritten.
    """
    run = Run.at(spark, out, "order_table_upsert", run_at)
    run.claim(data_dir, folder)
    pages = _load_pages(run, data_dir, GRAPHQL_ORDERS, strict, folder)
    orders = OrderTable.of(run, Tables(spark, data_dir)["shop_orders"])
    actions = orders.merge(parse_graphql_orders(landed.explode_page_records(pages)))
    return (
        orders.read()
        .join(actions, "order_id", "left")
        .fillna("kept", "action")
        .select(
            "order_id",
            "action",
            "name",
            "financial_status",
            "fulfillment_status",
            "subtotal",
            *named(
                tag_count=size_or_zero("tags"),
                line_count=size_or_zero("lines.quantity"),
            ),
            "fetched_at",
        )
    )


def raw_order_flatten(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten raw REST orders to CSV with one column per dotted field path, and report the columns.

    The ``leaves`` table holds the same data in long format, ``(seq, column_path, value)``, which
    is better suited to records with many distinct fields.
    """
    run = Run.at(spark, out, "raw_order_flatten", run_at)
    run.claim(data_dir, folder)
    pages = _load_pages(run, data_dir, REST_ORDERS.untyped(), strict, folder)
    records = landed.explode_page_records(pages)
    leaves = run.table("leaves", raw_records.flatten_records(records))
    path_counts = run.table("columns", raw_records.count_paths(leaves))
    if paths := sorted(path for (path,) in path_counts.select("column_path").collect()):
        pivoted = raw_records.pivot_leaves(records, leaves, paths)
        run.csv(
            "orders.csv",
            pivoted,
            CsvLayout(dict(zip(pivoted.columns, paths, strict=True))),
        )
    return path_counts


def product_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load GraphQL and REST product pages into one flat variant table.

    ``folder`` holds saved pages in ``products_graphql`` or ``products_rest``.
    """
    run = Run.at(spark, out, "product_pages_ingest", run_at)
    run.claim(data_dir, folder)
    shapes = (GRAPHQL_PRODUCTS, REST_PRODUCTS)
    files = Tables(spark, data_dir).landed_kinds(
        [shape.kind for shape in shapes], folder
    )
    pages = (ingest_pages(run, files, shape, strict) for shape in shapes)
    records = _extract_records(
        run, data_dir, "catalog_variants", lambda: build_variant_pages(*pages)
    )
    listings = parse_variant_listings(records)
    return run.table(
        "catalog_variants.parquet", deduplicate_variants(listings).orderBy("seq")
    ).select(
        "variant_id",
        "product_id",
        "inventory_item_id",
        "sku",
        "barcode",
        "inventory_quantity",
        "available_for_sale",
        "file_id",
        "listings",
    )


def payout_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load payout pages into the payout table."""
    run = Run.at(spark, out, "payout_pages_ingest", run_at)
    run.claim(data_dir, folder)
    load_pages = partial(_load_pages, run, data_dir, PAYOUT_PAGES, strict, folder)
    records = _extract_records(run, data_dir, "payouts", load_pages)
    return run.table("payouts.parquet", parse_latest_payouts(records)).drop("seq")


def balance_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load balance transaction pages, for all payouts at once, into the transaction table."""
    run = Run.at(spark, out, "balance_pages_ingest", run_at)
    run.claim(data_dir, folder)
    load_pages = partial(_load_pages, run, data_dir, BALANCE_PAGES, strict, folder)
    records = _extract_records(run, data_dir, "balance_txns", load_pages)
    return run.table("balance_txns.parquet", parse_latest_txns(records)).drop("seq")


def refund_documents_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load refund documents into the nested refund table, and return control totals.

    A saved document is named after its order, as in ``Order-17.json``.
    """
    run = Run.at(spark, out, "refund_documents_ingest", run_at)
    run.claim(data_dir, folder)
    pages = _load_pages(run, data_dir, REFUND_DOCUMENTS, strict, folder)
    run.table("quarantine/without_order_id", get_documents_missing_order_id(pages))
    return run.table("order_refunds.parquet", parse_latest_refunds(pages)).select(
        "order_id",
        "origin",
        "return_pos",
        "refund_pos",
        "refund_id",
        "created_date",
        "total",
        size_or_zero("lines").alias("line_count"),
        total("lines.quantity", kind="bigint").alias("units"),
        total("lines.subtotal").alias("subtotal"),
        total("lines.tax").alias("tax"),
        total("shipping_lines.subtotal").alias("shipping"),
        total("shipping_lines.tax").alias("shipping_tax"),
        to_money(get("return_fees", 0)).alias("return_fee"),
    )
