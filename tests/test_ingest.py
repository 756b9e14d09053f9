"""Tests for ingesting landed API pages into the tables used by downstream jobs."""

from datetime import UTC, date, datetime

import pytest

from tests.measures import NO_BROADCAST_CONF, measured
from tests.pages import order_page, product_page, shop_money, with_throttle_error
from tests.shop import (
    HOUR,
    all_values,
    drop_file,
    make_edges,
    landed,
    order,
    read_export_text,
    values,
    make_variant,
)
from tillbook.operators.orders.selection import get_latest_orders
from tillbook.plans.catalog.barcodes import barcode_index_refresh
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.ingest import files, pages
from tillbook.sources.tables import Tables

# Intentionally invalid pages: throttled, HTTP error, truncated JSON, and null data.
INVALID_PAGES = [
    landed("orders_graphql", {"errors": [{"message": "THROTTLED"}]}),
    landed("orders_graphql", "<html>", http_status=502),
    landed("orders_graphql", '{"data": {"orders": {"edges": []}}'),
    landed("orders_graphql", {"data": None}),
]


@pytest.mark.parametrize("job", [pages.landed_page_check, pages.order_pages_ingest])
def test_strict_mode_fails_on_invalid_pages_but_allows_throttled_pages(shop, job):
    shop.store(landed_files=[order_page(1), INVALID_PAGES[0]])
    shop.report(job, strict=True)
    shop.store(landed_files=[order_page(1), INVALID_PAGES[3]])
    with pytest.raises(ValueError, match="no_data"):
        shop.report(job, strict=True)


def test_saved_pages_are_read_in_modification_time_order(shop):
    drop_file(shop.root / "saved/z.json", order_page(1)["body"], RUN_AT - HOUR)
    input_dir = drop_file(shop.root / "saved/a.json", order_page(2)["body"], RUN_AT)
    orders_df = shop.report(pages.order_pages_ingest, folder=input_dir)
    assert values(orders_df, "file_id", "order_id") == [(1, "o1"), (2, "o2")]


def test_order_upsert_is_idempotent(shop):
    existing_orders = [order(1), order(2, fetched_at=RUN_AT), order(3)]
    shop.store(shop_orders=existing_orders, landed_files=[order_page(1, 2, 4)])
    job = pages.order_table_upsert
    actions = dict(values(shop.run(job), "order_id", "action"))
    assert actions == {"o1": "updated", "o2": "stale", "o3": "kept", "o4": "inserted"}
    input_dir = drop_file(shop.root / "saved/page.json", order_page(1, 2, 4)["body"])
    first_run_rows = shop.kept("shop_orders").orderBy("seq").collect()
    shop.run(job, run_at=RUN_AT + HOUR, folder=input_dir)
    assert shop.kept("shop_orders").orderBy("seq").collect() == first_run_rows
    assert [row.order_id for row in first_run_rows] == ["o2", "o3", "o1", "o4"]


def test_both_refund_formats_parse_to_same_line_items(shop):
    item = {
        "quantity": 1,
        "lineItem": {"variant": {"barcode": "007"}, "sku": "27-007-M"},
    }
    scalar_refund = {
        "refundLineItems": make_edges([item | {"subtotal": "8.00", "totalTax": "0.50"}])
    }
    money_set_item = item | {
        "subtotalSet": shop_money("8.00"),
        "totalTaxSet": shop_money("0.50"),
    }
    document = {
        "returns": make_edges([{"refunds": make_edges([scalar_refund])}]),
        "refunds": [{"refundLineItems": make_edges([money_set_item])}],
    }
    body = {"data": {"order": document}}
    shop.store(
        landed_files=[
            landed("refund_document", body, subject_id=s) for s in ("o1", None)
        ]
    )
    shop.run(pages.refund_documents_ingest)
    quarantined_df = shop.table(
        pages.refund_documents_ingest, "quarantine/without_order_id"
    )
    assert values(quarantined_df, "file_id") == [2]
    refunds_df = Tables(shop.spark, str(shop.path(pages.refund_documents_ingest, "")))[
        "order_refunds"
    ]
    lines = values(
        refunds_df.selectExpr("inline(lines)"),
        "variant.barcode",
        "sku",
        "subtotal",
        "tax",
    )
    assert lines == [("007", "27-007-M", "8.00", "0.50")] * 2


def test_flatten_creates_column_per_json_path_and_preserves_all_leaves(shop):
    records = [
        {
            "id": 1,
            "customer": {"id": 7, "empty": {}},
            "tags": ["a", {"b": 1}],
            "Note": "x",
        },
        {"id": 2, "customer": None, "note": ""},
    ]
    shop.store(landed_files=[landed("orders_rest", {"orders": records})])
    job = pages.raw_order_flatten
    shop.run(job)
    assert read_export_text(shop.path(job, "orders.csv")).splitlines() == [
        "Note,customer,customer.id,id,note,tags",
        'x,,7,1,,"[""a"",{""b"":1}]"',
        ",,,2,,",
    ]
    leaves = values(shop.table(job, "leaves").filter("seq = 2"), "column_path", "value")
    assert leaves == [("customer", None), ("id", "2"), ("note", "")]


def test_flatten_handles_thousands_of_sparse_columns(shop):
    records = [{f"k{number:04d}": number for number in range(2_000)}, {"last": "x"}]
    shop.store(landed_files=[landed("orders_rest", {"orders": records})])
    assert shop.run(pages.raw_order_flatten).count() == 2_001
    header, _, last_row = read_export_text(
        shop.path(pages.raw_order_flatten, "orders.csv")
    ).splitlines()
    assert (header.split(","), last_row) == ([*records[0], "last"], "," * 2_000 + "x")


def test_cache_import_keeps_last_entry_and_quarantines_truncated_files(shop):
    bodies = (
        '{"01": 1, "01": 2, "02": 3, "02": null}',
        '{"0\\u0031": 2}',
        '{"03": 4, "04": ',
    )
    shop.store(landed_files=[landed("barcode_cache", body) for body in bodies])
    index_df = shop.run(files.barcode_cache_import)
    assert values(index_df, *index_df.columns) == [
        ("01", "gid://shop/InventoryItem/2", 2, False),
        ("02", "gid://shop/InventoryItem/3", 1, False),
    ]
    assert values(shop.table(files.barcode_cache_import, "quarantine"), "body") == [
        bodies[2]
    ]


def test_failed_updates_are_logged_with_all_error_messages(shop):
    errors = [{"message": "too low"}, {"message": "locked"}]
    payloads = [{"userErrors": errors}, {"userErrors": []}]
    bodies = [{"data": {"inventoryItemUpdate": payload}} for payload in payloads]
    shop.store(landed_files=[landed("cost_update", body) for body in bodies])
    job = files.update_response_outcomes
    assert values(shop.run(job), "error_message") == [None, "too low"]
    assert values(shop.table(job, "failures"), "messages") == [["too low", "locked"]]


def test_multiple_loads_deduplicate_to_latest_row_per_order(shop):
    job = pages.order_pages_ingest
    paid_body = order_page(1, 2)["body"]
    shop.run(job, folder=drop_file(shop.root / "monday/a.json", paid_body))
    refunded_body = order_page(2)["body"].replace('"PAID"', '"REFUNDED"')
    for _ in range(2):
        shop.run(
            job,
            folder=drop_file(shop.root / "friday/a.json", refunded_body),
            run_at=RUN_AT + HOUR,
        )
    order_versions_df = shop.table(job, "shop_orders.parquet", label="*")
    assert values(
        get_latest_orders(order_versions_df), "seq", "order_id", "financial_status"
    ) == [
        (1, "o1", "PAID"),
        (3, "o2", "REFUNDED"),
    ]


@pytest.mark.parametrize("file_id", [3, 2**62])
def test_new_order_version_supersedes_existing_regardless_of_file_id(shop, file_id):
    refunded_body = order_page(1)["body"].replace('"PAID"', '"REFUNDED"')
    landed_files = [
        landed("orders_graphql", refunded_body, file_id=file_id),
        order_page(2, 1, 3),
    ]
    shop.store(shop_orders=[order(1, seq=29_800)], landed_files=landed_files)
    shop.run(pages.order_pages_ingest)
    data_dirs = (shop.data, shop.path(pages.order_pages_ingest, ""))
    existing_df, new_df = (
        Tables(shop.spark, str(data_dir))["shop_orders"] for data_dir in data_dirs
    )
    latest_rows = values(
        get_latest_orders(existing_df.union(new_df)),
        "seq",
        "order_id",
        "financial_status",
    )
    assert [row[1:] for row in latest_rows] == [
        ("o2", "PAID"),
        ("o3", "PAID"),
        ("o1", "REFUNDED"),
    ]


def test_page_ingest_does_not_shuffle_order_records(shop, configure):
    configure(NO_BROADCAST_CONF)
    shop.store(landed_files=[order_page(number) for number in range(200)])
    with measured(shop.spark) as metrics:
        shop.run(pages.order_pages_ingest)
    assert metrics.rows_written == 400 and metrics.shuffled_rows < 10


def test_orders_in_throttled_pages_are_not_loaded(shop):
    shop.store(landed_files=[with_throttle_error(order_page(1)), order_page(2)])
    assert values(shop.report(pages.order_pages_ingest, strict=True), "order_id") == [
        "o2"
    ]
    check_results = values(shop.report(pages.landed_page_check), "verdict", "records")
    assert check_results == [("ok", 1), ("throttled", 0)]


def test_flatten_handles_deep_nesting_without_python_udfs(shop):
    nested_json = '{"a":' * 30 + '"{\\"text\\": 1}"' + "}" * 30
    records = f'[{nested_json}, {{"n": 1, "n": 2, "x.y": 3, "x": {{"y": 4}}}}, {{}}, null, [1]]'
    shop.store(landed_files=[landed("orders_rest", f'{{"orders": {records}}}')])
    with measured(shop.spark) as metrics:
        actual = all_values(shop.run(pages.raw_order_flatten))
    assert actual == [(".".join("a" * 30), 1, 1), ("n", 1, 1), ("x.y", 1, 1)]
    rows = read_export_text(
        shop.path(pages.raw_order_flatten, "orders.csv")
    ).splitlines()[1:]
    assert rows == ['"{""text"": 1}",,', ",2,4", ",,", ",,", ",,"]
    assert "variant_explode" in metrics.plans and "Arrow" not in metrics.plans


def test_rest_and_graphql_product_pages_are_ordered_by_modification_time(shop):
    rest_body = '{"products": [{"id": 4, "variants": [{"id": 1, "barcode": "early"}]}]}'
    drop_file(shop.root / "saved/products_rest/a.json", rest_body, RUN_AT - HOUR)
    drop_file(
        shop.root / "saved/products_graphql/a.json",
        product_page("p", (1, "late"))["body"],
    )
    variants_df = shop.report(
        pages.product_pages_ingest, folder=str(shop.root / "saved")
    )
    assert values(variants_df, "barcode", "file_id", "listings") == [("late", 2, 2)]


def test_barcode_index_refresh_accepts_imported_cache(shop):
    cache_file = landed("barcode_cache", {"01": 1})
    shop.store(landed_files=[cache_file], catalog_variants=[make_variant(2, "02")])
    shop.run(files.barcode_cache_import)
    index_path = str(shop.path(files.barcode_cache_import, "barcode_index.parquet"))
    for expected_change in ("inserted", "unchanged"):
        merged_df = shop.report(barcode_index_refresh, index_path=index_path)
        assert values(merged_df, "barcode", "change") == [
            ("01", "kept"),
            ("02", expected_change),
        ]
    assert values(shop.spark.read.parquet(index_path), "barcode") == ["01"]


LATE_EVENING = "2025-01-31T23:30:00-07:00"
ITS_INSTANT = datetime(2025, 2, 1, 6, 30, tzinfo=UTC)
ITS_DATE = date(2025, 1, 31)


def run_and_check_ingest(shop, job, table_name, *input_pages):
    """Ingest same-kind pages plus a failed page, check the table and quarantine, and return the rows."""
    kind = input_pages[0]["kind"]
    shop.store(landed_files=[*input_pages, landed(kind, "down", http_status=503)])
    rows = all_values(shop.run(job))
    assert values(shop.table(job, f"quarantine/{kind}"), "body") == ["down"]
    assert len(
        set(values(Tables(shop.spark, str(shop.path(job, "")))[table_name], "seq"))
    ) == len(rows)
    return rows


def test_rest_orders_preserve_local_date(shop):
    item = {
        "quantity": 2,
        "tax_lines": [{"price": "1.10"}],
        "duties": [{"price": "0.40"}],
    }
    record = {
        "id": 5,
        "order_number": 1005,
        "created_at": LATE_EVENING,
        "financial_status": "paid",
        "fulfillment_status": "",
        "tags": "vip, ,gift",
        "subtotal_price": "19.00",
        "line_items": [item, item | {"discount_allocations": [{"amount": "1.00"}]}],
        "shipping_lines": [{"price": "4.95", "tax_lines": [{"price": "0.25"}]}],
    }
    page = landed("orders_rest", {"orders": [record]})
    (row,) = run_and_check_ingest(shop, pages.rest_orders_ingest, "shop_orders", page)
    assert row[:7] == (1, 0, "gid://shop/Order/5", "#1005", ITS_INSTANT, ITS_DATE, None)
    assert row[7:13] == ("paid", "", None, "vip, ,gift", 2, "19.00")
    assert row[13:] == (2, 4, "2.20", "1.00", "0.80", "4.95", "0.25")


def test_rest_and_graphql_variants_normalize_to_same_id(shop):
    rest_variant = {"id": 1, "inventory_item_id": 8, "barcode": " 007"}
    rest_page = landed(
        "products_rest", {"products": [{"id": 4, "variants": [rest_variant]}]}
    )
    graphql_page = product_page("p", (1, "001"), (2, "002"), (None, "003"))
    first, second = run_and_check_ingest(
        shop, pages.product_pages_ingest, "catalog_variants", graphql_page, rest_page
    )
    ids = [
        f"gid://shop/{name}"
        for name in ("ProductVariant/1", "Product/4", "InventoryItem/8")
    ]
    assert first == (*ids, None, " 007", None, None, 2, 2)
    assert second == (
        "gid://shop/ProductVariant/2",
        "p",
        "i2",
        None,
        "002",
        3,
        True,
        1,
        1,
    )


def test_payout_ingest_keeps_latest_record_and_leaves_missing_amounts_null(shop):
    node = {
        "id": "pay1",
        "issuedAt": LATE_EVENING,
        "net": {"amount": "8.00", "currencyCode": "EUR"},
        "summary": {
            "chargesFee": {"amount": "0.30"},
            "refundsFeeGross": {"amount": "-2.00"},
        },
    }
    nodes = [
        node | {"status": "SCHEDULED"},
        node | {"status": "PAID"},
        node | {"id": None},
    ]
    page = landed(
        "payouts", {"data": {"paymentsAccount": {"payouts": make_edges(nodes)}}}
    )
    (row,) = run_and_check_ingest(
        shop, pages.payout_pages_ingest, "payouts", page, page
    )
    assert row[:6] == ("pay1", ITS_INSTANT, ITS_DATE, "PAID", "8.00", "EUR")
    assert row[6:] == (None, "-2.00", None, None, "0.30", None)


def test_transactions_without_order_or_payout_are_kept(shop):
    charge = {
        "id": "t1",
        "transactionDate": LATE_EVENING,
        "type": "CHARGE",
        "associatedOrder": {"name": "#1"},
        "associatedPayout": {"id": "pay1"},
        "amount": {"amount": "10.00"},
    }
    txn_edges = make_edges(
        [charge, {"id": "t2", "type": "TRANSFER", "net": {"amount": "-9.70"}}]
    )
    page = landed(
        "balance_txns",
        {"data": {"paymentsAccount": {"balanceTransactions": txn_edges}}},
    )
    assert run_and_check_ingest(
        shop, pages.balance_pages_ingest, "balance_txns", page, page
    ) == [
        ("t1", ITS_DATE, "CHARGE", "#1", "pay1", "10.00", None, None),
        ("t2", None, "TRANSFER", None, None, None, None, "-9.70"),
    ]
