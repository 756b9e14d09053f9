"""Parsers that flatten GraphQL and REST product pages into variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, count, flatten, transform

from tillbook.functions import size_or_zero
from tillbook.functions.identifiers import resource_id
from tillbook.operators.frames import conform_to_schema, record
from tillbook.operators.relational import last_per_key
from tillbook.schemas import CATALOG_VARIANTS_SCHEMA
from tillbook.sources.landed import PageShape, connection_type

_VARIANT_FIELDS = """
    id string, inventoryItem struct<id string>, sku string, barcode string,
    inventoryQuantity string, availableForSale string"""

GRAPHQL_PRODUCTS = PageShape(
    "products_graphql",
    "data.products.edges",
    f"struct<node struct<id string, variants {connection_type(_VARIANT_FIELDS)}>>",
)

REST_PRODUCTS = PageShape(
    "products_rest",
    "products",
    """struct<id string, variants array<struct<
        id string, inventory_item_id string, sku string, barcode string,
        inventory_quantity string>>>""",
)


def _parse_graphql_variants(edge: Column) -> Column:
    return transform(
        edge["node"]["variants"]["edges"]["node"],
        lambda variant: record(
            product_id=edge["node"]["id"],
            variant_id=variant["id"],
            inventory_item_id=variant["inventoryItem"]["id"],
            sku=variant["sku"],
            barcode=variant["barcode"],
            inventory_quantity=variant["inventoryQuantity"],
            available_for_sale=variant["availableForSale"],
        ),
    )


def _parse_rest_variants(product: Column) -> Column:
    return transform(
        product["variants"],
        lambda variant: record(
            product_id=resource_id("Product", product["id"]),
            variant_id=resource_id("ProductVariant", variant["id"]),
            inventory_item_id=resource_id(
                "InventoryItem", variant["inventory_item_id"]
            ),
            sku=variant["sku"],
            barcode=variant["barcode"],
            inventory_quantity=variant["inventory_quantity"],
        ),
    )


def build_variant_pages(graphql_pages: DataFrame, rest_pages: DataFrame) -> DataFrame:
    """Union decoded GraphQL and REST pages, flattening their product records into variants."""
    graphql, rest = (
        pages.withColumn(
            "records", flatten(array_compact(transform("records", parser)))
        )
        for pages, parser in (
            (graphql_pages, _parse_graphql_variants),
            (rest_pages, _parse_rest_variants),
        )
    )
    combined = graphql.unionByName(rest, allowMissingColumns=True)
    return combined.withColumn("record_count", size_or_zero("records"))


def parse_variant_listings(records: DataFrame) -> DataFrame:
    """Conform records from `build_variant_pages` to the catalog schema, plus ``file_id``."""
    return conform_to_schema(
        records.select("seq", "file_id", "record.*"), CATALOG_VARIANTS_SCHEMA, "file_id"
    )


def deduplicate_variants(listings: DataFrame) -> DataFrame:
    """Return the latest record per non-null variant ID, with its occurrence count in ``listings``."""
    valid_listings = listings.filter(col("variant_id").isNotNull())
    latest = last_per_key(valid_listings, ["variant_id"], ["seq"], listings=count("*"))
    return latest.select(*listings.columns, "listings")
