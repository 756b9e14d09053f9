"""Sales metrics. Each function takes the full order history and uses only the latest versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_format,
    explode,
    inline,
    lower,
    trunc,
    try_divide,
)

from tillbook.functions.money import to_money, or_zero, total
from tillbook.functions.text import is_not_blank, null_as_empty
from tillbook.operators.frames import named
from tillbook.operators.orders import amounts
from tillbook.operators.orders.gates import is_sale
from tillbook.operators.orders.selection import (
    select_latest_values,
    filter_to_latest_versions,
)
from tillbook.schemas import TAX_RATE_TYPE


def get_sales_lines(versions: DataFrame) -> DataFrame:
    """Return one row per active line of each sale, with the line's ``net`` amount."""
    lines = versions.filter(is_sale()).withColumn("line", explode("lines"))
    active_lines = lines.filter(col("line.current_quantity") > 0).select(
        "order_id",
        "seq",
        "currency",
        "created_date",
        "line.*",
        amounts.line_net(col("line")).alias("net"),
    )
    return filter_to_latest_versions(active_lines, versions)


def build_sales_journal(versions: DataFrame) -> DataFrame:
    """Compute control totals per currency and day, with a month-to-date subtotal."""
    order_totals = {
        "subtotal": total("active", amounts.line_net),
        "discounts": total("active", amounts.line_discounts),
        "tax": total("active", amounts.line_tax) + amounts.shipping_tax(),
        "shipping": or_zero("total_shipping") - amounts.shipping_discounts(),
        "fees": amounts.transaction_fees(),
    }
    orders = select_latest_values(
        versions.withColumn("active", amounts.active_lines()),
        "currency",
        "created_date",
        is_sale=is_sale(),
        units=total("active.current_quantity", kind="bigint"),
        **{name: to_money(value) for name, value in order_totals.items()},
    )
    daily_totals = (
        orders.filter("is_sale")
        .groupBy("currency", col("created_date").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            F.sum("units").alias("units"),
            *(to_money(F.sum(name)).alias(name) for name in order_totals),
        )
    )
    month_window = Window.partitionBy("currency", trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return daily_totals.withColumn(
        "month_to_date", to_money(F.sum("subtotal").over(month_window))
    )


def aggregate_taxes_by_rate(versions: DataFrame) -> DataFrame:
    """Aggregate line taxes and taxable amounts by month, currency, title and rate."""
    tax_lines = get_sales_lines(versions).select(
        "currency", "created_date", "net", inline("taxes")
    )
    title = lower(null_as_empty("title"))
    return tax_lines.groupBy(
        date_format("created_date", "yyyy-MM").alias("tax_month"),
        "currency",
        *named(
            title=title, rate=or_zero("rate").cast(TAX_RATE_TYPE), is_vat=title == "vat"
        ),
    ).agg(
        count("*").alias("tax_lines"),
        to_money(F.sum("price")).alias("tax"),
        to_money(F.sum("net")).alias("taxable"),
    )


def _explode_barcode_units(
    df: DataFrame, quantity_col: str, *passthrough_cols: str
) -> DataFrame:
    # Zipping just these two fields lets the scan prune the other nested fields.
    pairs = arrays_zip("lines.variant.barcode", "lines.quantity")
    return df.select(*passthrough_cols, inline(pairs).alias("barcode", quantity_col))


def compute_refund_rates(versions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute the ratio of refunded units to ordered units per barcode.

    ``refunds`` must be deduplicated. Refunds nested under a return are excluded because they also
    appear on the order.
    """
    ordered_units = _explode_barcode_units(versions, "ordered", "order_id", "seq")
    units = filter_to_latest_versions(ordered_units, versions).unionByName(
        _explode_barcode_units(refunds.filter(col("origin") == "order"), "refunded"),
        allowMissingColumns=True,
    )
    return (
        units.groupBy("barcode")
        .agg(
            or_zero(F.sum("ordered")).alias("ordered_units"),
            or_zero(F.sum("refunded")).alias("refunded_units"),
        )
        .filter(is_not_blank("barcode"))
        .withColumn("refund_rate", try_divide("refunded_units", "ordered_units"))
    )
