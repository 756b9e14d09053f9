"""End-to-end tests for multi-step jobs."""

import csv
import io

from pyspark.sql.functions import lit, right

from tests.pages import product_page, with_throttle_error
from tests.shop import HOUR, all_values, landed, order, values, make_variant
from tillbook.plans.catalog.refresh import catalog_refresh
from tillbook.plans.defaults import RUN_AT

TOTALS_COLUMNS = (
    "export_name delivered field_count records order_numbers units subtotal".split()
)


def test_catalog_refresh_upserts_variants_and_updates_barcode_index(shop):
    def make_existing_variant(number, barcode):
        fields = {
            "variant_id": f"gid://shop/ProductVariant/{number}",
            "product_id": "p",
        }
        return make_variant(number, barcode, **fields)

    rest_body = {
        "products": [{"id": 4, "variants": [{"id": 3, "inventory_item_id": 3}]}]
    }
    shop.store(
        catalog_variants=[
            make_existing_variant(1, "001"),
            make_existing_variant(2, "002"),
            make_existing_variant(3, "003"),
            make_existing_variant(4, "001"),
        ],
        landed_files=[
            product_page("p", (5, "002"), (1, "001"), (None, "009")),
            landed("products_rest", rest_body),
            product_page(None, (2, "x")),
            with_throttle_error(product_page("p", (4, "x"))),
        ],
        barcode_index=[{"barcode": "003", "inventory_item_id": "i3"}],
    )
    merged_df = shop.run(catalog_refresh).withColumn(
        "number", right("variant_id", lit(1))
    )
    columns = ("number", "action", "barcode", "previous_barcode", "indexed_item_id")
    assert values(merged_df.filter("available_for_sale"), *columns) == [
        ("1", "unchanged", "001", "001", "i1"),
        ("2", "kept", "002", "002", "i5"),
        ("3", "updated", None, "003", None),
        ("4", "kept", "001", "001", "i1"),
        ("5", "inserted", "002", None, "i5"),
    ]
    assert values(shop.table(catalog_refresh, "quarantine/without_id"), "barcode") == [
        "009",
        "x",
    ]
    rerun_df = shop.run(catalog_refresh, run_at=RUN_AT + HOUR)
    assert values(rerun_df, "action") == ["kept"] * 2 + ["unchanged"] * 3
    (version_dir,) = (shop.out / "barcode_index").iterdir()
    index_rows = all_values(shop.spark.read.parquet(str(version_dir)))
    assert index_rows == [("001", "i1"), ("002", "i5"), ("003", "i3")]
