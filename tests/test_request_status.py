"""Tests for matching storefront responses to their requests and inventory items."""

import pytest

from tests.measures import measured
from tests.shop import (
    DAY,
    HOUR,
    all_values,
    drop_file,
    make_feed_row,
    landed,
    make_list_rows,
    values,
    make_variant,
)
from tillbook.operators import sizing
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.ingest.files import update_retry_queue
from tillbook.plans.stock.requests import stock_request_status
from tillbook.plans.stock.sync import stock_sync, stock_update_outbox


def make_response(item_id, days_ago, *errors, kind="stock_update", **fields):
    payload = {"userErrors": [{"message": error} for error in errors]}
    body = {
        "data": {
            "inventorySetOnHandQuantities": payload,
            "inventoryItemUpdate": payload,
        }
    }
    return landed(
        kind, body, subject_id=item_id, landed_at=RUN_AT - days_ago * DAY, **fields
    )


def test_response_matches_latest_preceding_request(shop):
    rows = [("001", 1, 1), ("001", 2, 9), ("001", 3, 9), ("001", 4, 5), ("002", 5, 300)]
    shop.store(
        stock_feed=[
            make_feed_row(barcode, str(units), f"{age}.csv", age)
            for barcode, units, age in rows
        ],
        catalog_variants=[make_variant(1, "001"), make_variant(2, "002")],
        control_lines=make_list_rows("locations", "7"),
        landed_files=[
            make_response("i1", 6, "locked"),
            make_response("i1", 9),
            make_response("i1", 10),
            make_response(None, 0),
            make_response("i2", 0, http_status=503),
            make_response("i2", 0),
            make_response("i9", 0),
            make_response("i1", 0, kind="cost_update"),
        ],
    )
    for _ in range(2):
        assert all_values(shop.run(stock_request_status).drop("requested_at")) == [
            (1, "i1", 1, "pending", 0, None, None),
            (2, "i1", 2, "superseded", 0, None, None),
            (3, "i1", 3, "failed", 2, 1, "user_error"),
            (4, "i1", 4, "superseded", 0, None, None),
            (5, "i2", 5, "applied", 2, 6, "no_adjustment"),
        ]
    assert values(
        shop.table(stock_request_status, "unmatched_responses"), "file_id"
    ) == [3, 4, 7]
    assert shop.requests().isEmpty()


def test_reconciles_outbox_requests_with_saved_responses(shop):
    variants = [
        make_variant(n, "001", inventory_item_id=f"gid://shop/InventoryItem/{n}")
        for n in "123"
    ]
    shop.store(stock_feed=[make_feed_row("001", "5")], catalog_variants=variants)
    shop.run(stock_sync, location="7")
    drop_file(
        shop.root / "saved/InventoryItem-1.json",
        make_response(None, 0)["body"],
        RUN_AT + HOUR,
    )
    folder = drop_file(
        shop.root / "saved/InventoryItem-2.http-429.txt", "slow down", RUN_AT + HOUR
    )
    status_df = shop.run(
        stock_request_status, outbox=str(shop.out / "outbox"), folder=folder
    )
    actual = [
        row[1:] for row in values(status_df, "inventory_item_id", "status", "outcome")
    ]
    assert actual == [
        ("applied", "no_adjustment"),
        ("failed", "http_error"),
        ("pending", None),
    ]
    request_keys = values(shop.table(stock_request_status, "status"), "request_key")
    assert request_keys == values(shop.requests(), "request_key")
    with pytest.raises(FileNotFoundError, match="outbox"):
        shop.report(stock_request_status, outbox=str(shop.root / "mistyped"))


def test_request_status_bounds_rows_per_task(shop, monkeypatch):
    shop.store(
        stock_feed=[
            make_feed_row("001", "5", f"{age}.csv", age)
            for age in [5] * 1_000 + [2] * 1_000
        ],
        catalog_variants=[make_variant(1, "001")],
        landed_files=[make_response("i1", 3), make_response("i1", 9)],
    )
    shop.run(stock_update_outbox, location="7")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    with measured(shop.spark) as metrics:
        status_df = shop.run(stock_request_status, outbox=str(shop.out / "outbox"))
    assert metrics.most_rows_fetched < 400
    status_overrides = {1_000: "applied", 2_000: "pending"}
    expected = [
        (seq, status_overrides.get(seq, "superseded")) for seq in range(1, 2_001)
    ]
    assert values(status_df, "feed_seq", "status") == expected


def test_retries_only_items_that_failed_since_last_success(shop):
    shop.store(
        landed_files=[
            make_response("i1", 1, "locked"),
            make_response("i1", 2, http_status=429),
            make_response("i1", 3),
            make_response("i1", 4, "locked"),
            make_response("i1", 0, kind="cost_update"),
            make_response("i2", 1, "locked"),
            make_response("i2", 1),
            make_response("i3", 1),
            make_response("i3", 1, http_status=500),
            make_response(None, 0, "locked"),
        ]
    )
    assert all_values(shop.report(update_retry_queue)) == [
        ("stock_update", "i1", "user_error", RUN_AT - DAY, 2),
        ("stock_update", "i3", "http_error", RUN_AT - DAY, 1),
    ]
