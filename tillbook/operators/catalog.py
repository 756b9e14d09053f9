"""The product catalog: lookups by barcode and id, the barcode index, and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.functions import null_as_false
from tillbook.functions.identifiers import barcode_or_default
from tillbook.functions.money import or_zero
from tillbook.functions.text import is_not_blank, strip
from tillbook.operators.frames import named, record
from tillbook.operators.graphs import connected_components
from tillbook.operators.relational import first_per_key, last_per_key, skew_safe_join
from tillbook.operators.running import with_row_number
from tillbook.storage import materialize


def get_latest_variants(variants: DataFrame) -> DataFrame:
    """Return the latest record for each variant."""
    return last_per_key(variants, ["variant_id"], ["seq"])


def filter_barcoded_variants(variants: DataFrame) -> DataFrame:
    """Return variants with a non-blank barcode, leaving the barcode untrimmed."""
    return variants.filter(is_not_blank("barcode"))


def is_sellable() -> Column:
    """Return whether a variant is in stock and available for sale."""
    return (col("inventory_quantity") > 0) & col("available_for_sale")


def attach_barcode(
    lines: DataFrame, variants: DataFrame, name: str, placeholder: str
) -> DataFrame:
    """Add the catalog barcode for each ``variant_id``, or ``placeholder`` for unknown variants."""
    barcodes = variants.groupBy("variant_id").agg(
        max_by(struct("barcode"), "seq").alias("_variant")
    )
    joined = skew_safe_join(lines, barcodes, ["variant_id"], "left")
    return joined.withColumn(
        name, barcode_or_default(col("_variant"), placeholder)
    ).drop("_variant")


def count_barcodes(variants: DataFrame) -> DataFrame:
    """Count the variants for each distinct barcode."""
    return (
        filter_barcoded_variants(variants)
        .groupBy("barcode")
        .agg(count("*").alias("variant_count"))
    )


def find_by_barcode(variants: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Look up the first product and variant for each barcode, with a ``found`` flag."""
    matches = skew_safe_join(variants, barcodes, ["barcode"], "left_semi")
    first_matches = first_per_key(
        matches.select("barcode", "seq", "product_id", "variant_id"),
        ["barcode"],
        ["seq"],
    )
    return barcodes.join(first_matches, "barcode", "left").select(
        "barcode", col("seq").isNotNull().alias("found"), "product_id", "variant_id"
    )


def get_product_variants(variants: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Return the variants of the given products, with their position within the product."""
    projected = variants.select("product_id", "variant_id", "barcode", "seq")
    latest = get_latest_variants(
        skew_safe_join(projected, product_ids, ["product_id"], "left_semi")
    )
    numbered = with_row_number(
        latest, "variant_pos", groups=["product_id"], order=["seq"], start=0
    )
    return numbered.withColumn("variant_pos", col("variant_pos").cast("int"))


def build_index(variants: DataFrame) -> DataFrame:
    """Map each barcode to the inventory item of its latest variant. Supports streaming input."""
    return (
        filter_barcoded_variants(variants)
        .groupBy("barcode")
        .agg(
            max_by("inventory_item_id", "seq").alias("inventory_item_id"),
            F.max("seq").alias("source_seq"),
            count("*").alias("variants_seen"),
        )
    )


def merge_index(stored: DataFrame, variants: DataFrame) -> DataFrame:
    """Upsert the catalog's barcodes into the stored index, recording each entry's ``change``.

    Entries are never deleted, because the ERP may keep sending a retired barcode.
    """
    old = col("previous_item_id")
    new = col("inventory_item_id")
    change = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    previous = stored.select("barcode", new.alias("previous_item_id"))
    return previous.join(build_index(variants), "barcode", "full").select(
        "barcode",
        coalesce(new, old).alias("inventory_item_id"),
        old,
        change.alias("change"),
    )


def find_barcode_conflicts(variants: DataFrame) -> DataFrame:
    """Return trimmed barcodes shared by multiple variants or stored with surrounding whitespace."""
    trimmed = filter_barcoded_variants(variants).withColumns(
        {"padded": col("barcode") != strip("barcode"), "barcode": strip("barcode")}
    )
    grouped = trimmed.groupBy("barcode").agg(
        count("*").alias("variant_count"),
        count_distinct("product_id").alias("product_count"),
        count_if("padded").alias("padded_count"),
        count_if(null_as_false(is_sellable())).alias("sellable_count"),
        min_by("inventory_item_id", "seq").alias("first_item_id"),
        max_by("inventory_item_id", "seq").alias("last_item_id"),
    )
    return grouped.filter((col("variant_count") > 1) | (col("padded_count") > 0))


def group_linked_products(variants: DataFrame) -> DataFrame:
    """Group products connected by shared barcodes, returning each product's group id and size."""
    barcodes = filter_barcoded_variants(variants).select(
        strip("barcode").alias("barcode"), "product_id"
    )
    # Link each barcode's products to its minimum product id to avoid generating all pairs.
    shared = (
        barcodes.groupBy("barcode")
        .agg(F.min("product_id").alias("least"), F.max("product_id").alias("greatest"))
        .filter(col("least") != col("greatest"))
    )
    edges = skew_safe_join(barcodes, shared, ["barcode"]).select("product_id", "least")
    members = materialize(
        connected_components(edges.toDF("a", "b")).toDF("product_id", "group_id")
    )
    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = (
        variants.select("product_id")
        .distinct()
        .join(members, "product_id", "left")
        .withColumn("group_id", coalesce("group_id", "product_id"))
    )
    return skew_safe_join(grouped, sizes, ["group_id"], "left").select(
        "product_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def merge_catalog(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert variants, returning one row per variant with its ``action`` and ``previous_barcode``.

    An incoming record replaces the stored one, but inherits ``available_for_sale`` if its own is
    null, as in REST listings. Incoming ``seq`` values are offset by the stored maximum, preserving
    their order.
    """
    fields = ("product_id", "inventory_item_id", "sku", "barcode", "inventory_quantity")
    old, new = (
        df.select(
            "variant_id", struct("seq", *fields, "available_for_sale").alias(side)
        )
        for df, side in ((get_latest_variants(stored), "old"), (incoming, "new"))
    )
    latest = coalesce("new", "old")
    merged = {name: latest[name] for name in fields}
    merged["available_for_sale"] = coalesce(
        "new.available_for_sale", "old.available_for_sale"
    )
    is_unchanged = record(**merged) == record(
        **{name: col("old")[name] for name in merged}
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    max_stored_seq = or_zero(stored.agg(F.max("seq")).scalar())
    return old.join(new, "variant_id", "full").select(
        coalesce(col("new.seq") + max_stored_seq, "old.seq").alias("seq"),
        "variant_id",
        *named(**merged, action=action, previous_barcode=col("old.barcode")),
    )
