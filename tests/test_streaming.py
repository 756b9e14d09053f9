"""Incremental jobs neither lose nor duplicate records when restarted after a failure."""

import itertools
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.measures import NO_BROADCAST_CONF, measured
from tests.shop import (
    DAY,
    HOUR,
    make_cost_row,
    drop_file,
    make_feed_row,
    landed,
    order,
    make_txn,
    values,
    make_variant,
    write_table,
)
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.stock.audit import stock_audit
from tillbook.plans.streams import incremental
from tillbook.sinks.outbox import Outbox
from tillbook.sinks.stock_files import read_archive
from tillbook.sources import drop_path
from tillbook.sources.drop_path import DropWatcher
from tillbook.storage import scratch_path
from tillbook.streaming.aggregates import (
    BarcodeIndex,
    ChargeReconciliation,
    UpdateFailures,
)
from tillbook.streaming.costs import ItemCosts
from tillbook.streaming.drops import DropRegister
from tillbook.streaming.invoices import InvoiceExportJob
from tillbook.streaming.stock import StockLevelsFromFiles


@contextmanager
def stopping(job_class, after_batch: int):
    """Fail a job after a micro-batch is written but before Spark commits it to the checkpoint."""
    original_write_batch = job_class.write_batch

    def write_then_fail(job, batch_df, batch_id):
        original_write_batch(job, batch_df, batch_id)
        if batch_id == after_batch:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(job_class, "write_batch", write_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


def write_to_inbox(shop, table: str, file_stem: str, rows: list[dict]) -> str:
    write_table(shop.root / "inbox" / table / f"{file_stem}.parquet", table, rows)
    return str(shop.root / "inbox")


def test_each_order_is_invoiced_and_tagged_once(shop):
    job = incremental.stream_invoice_once
    unpaid = {"financial_status": "PENDING"}
    inbox = write_to_inbox(
        shop, "shop_orders", "a", [order(1), order(2, **unpaid), order(3, lines=[])]
    )
    with stopping(InvoiceExportJob, after_batch=0):
        shop.run(job, inbox=inbox)
    late_order = order(4, seq=7, fetched_at=RUN_AT + 6 * DAY)
    write_to_inbox(
        shop,
        "shop_orders",
        "b",
        [*(order(n, seq=n + 3) for n in (1, 2, 3)), late_order],
    )
    assert values(shop.run(job, inbox=inbox), "order_id", "copy_seq") == [
        ("o1", 1),
        ("o2", 5),
    ]
    assert values(shop.requests(), "subject_id") == ["o1", "o2", "o3"]
    assert len(list((shop.out / "delivery/_replaced").glob("[!.]*"))) == 1


def test_exported_orders_are_deduplicated_using_only_the_state_store(shop, configure):
    configure(NO_BROADCAST_CONF)
    job = incremental.stream_invoice_once
    shop.run(
        job,
        inbox=write_to_inbox(
            shop, "shop_orders", "a", [order(1, seq=9), order(1, seq=5)]
        ),
    )
    late_orders = [order(1, seq=2), order(1, seq=5), order(2, seq=11), order(2, seq=10)]
    with measured(shop.spark) as metrics:
        invoices_df = shop.run(
            job, inbox=write_to_inbox(shop, "shop_orders", "b", late_orders)
        )
    assert (
        "StateStoreSave" in metrics.plans and "batch-000000000000" not in metrics.plans
    )
    assert values(invoices_df, "order_id", "copy_seq") == [("o1", 5), ("o2", 10)]


def test_batch_without_new_orders_leaves_invoice_file_unchanged(shop):
    job = incremental.stream_invoice_once
    invoice_path = shop.out / "delivery/invoices.csv"
    shop.run(job, inbox=write_to_inbox(shop, "shop_orders", "a", [order(1)]))
    original_csv = invoice_path.read_text()
    shop.run(job, inbox=write_to_inbox(shop, "shop_orders", "b", [order(1, seq=2)]))
    assert "\n1,2025-02-04" in original_csv and invoice_path.read_text() == original_csv


def test_late_stock_file_does_not_overwrite_newer_stock(shop):
    shop.store(catalog_variants=[make_variant(1, "001"), make_variant(2, "002")])
    job = incremental.stream_stock_files
    inbox = drop_file(shop.root / "drop/tuesday.csv", "001,5\n001,6\n999,1\n001,x\n")
    shop.run(job, inbox=inbox, location="7")
    drop_file(shop.root / "drop/monday.csv", "001,9\n002,4\n", RUN_AT - 30 * DAY)
    with stopping(StockLevelsFromFiles, after_batch=1):
        shop.run(job, inbox=inbox, location="7")
    levels_df = shop.run(job, inbox=inbox, location="7")
    assert values(levels_df, *levels_df.columns) == [
        ("001", 6, "tuesday.csv", 3, 1),
        ("002", 4, "monday.csv", 1, 1),
        ("999", 1, "tuesday.csv", 1, 0),
    ]
    assert values(shop.requests(), "subject_id") == ["i1", "i2"]
    orphans_df = shop.report(stock_audit, archive=str(shop.out / "stock_archive"))
    assert values(orphans_df, "barcode") == ["002"]


def test_drops_with_same_file_name_are_each_applied_once_across_restart(shop):
    shop.store(catalog_variants=[make_variant(1, "001"), make_variant(2, "002")])
    job = incremental.stream_stock_files
    path = shop.root / "drop/stock.csv"
    inbox = drop_file(path, "001,5\n002,1\n", RUN_AT - DAY)
    with stopping(StockLevelsFromFiles, after_batch=0):
        shop.run(job, inbox=inbox, location="7")
    drop_file(path, "001,6\n")
    for _ in range(2):
        levels_df = shop.run(job, inbox=inbox, location="7")
        assert values(levels_df, "barcode", "quantity", "rows_seen") == [
            ("001", 6, 2),
            ("002", 1, 1),
        ]
    assert values(shop.requests(), "subject_id") == ["i1", "i1", "i2"]
    orphans_df = shop.report(stock_audit, archive=str(shop.out / "stock_archive"))
    assert values(orphans_df, "barcode") == ["002"]


REGISTER_COLUMNS = (
    "drop_no valid_rows stale added changed unchanged items_set stored_units".split()
)


def test_each_drop_at_same_path_is_registered_once(shop):
    shop.store(catalog_variants=[make_variant(1, "001"), make_variant(2, "001")])
    job = incremental.stream_stock_inbox
    path = shop.root / "drop/stock.csv"
    options = {"drop_path": str(path), "location": "7", "settle_seconds": 0}
    drop_file(path, "001,5\n999,2\n001,x\n")
    with stopping(DropRegister, after_batch=0):
        shop.run(job, **options)
    drop_file(path, "001,6\n999,2\n001,x\n")
    shop.run(job, **options)
    drop_file(path, "", RUN_AT + HOUR)
    shop.run(job, **options)
    register_df = shop.run(job, **options)
    assert values(register_df, *REGISTER_COLUMNS) == [
        (1, 2, 0, 2, 0, 0, 2, "7"),
        (2, 2, 0, 0, 1, 1, 2, "8"),
        (3, 0, 0, 0, 0, 0, 0, "8"),
    ]
    assert values(shop.requests(), "subject_id") == ["i1", "i1", "i2", "i2"]
    archive_df = read_archive(shop.spark, str(shop.out / "stock_archive"))
    assert values(register_df, "archive_name") == sorted(
        set(values(archive_df, "file_name"))
    )
    assert values(shop.table(job, "quarantine", "batch-000000000000"), "quantity") == [
        "x"
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_replayed_register_is_independent_of_batch_size(shop, size):
    drops = [
        ("z", 1, [("001", "5"), ("001", "4"), ("002", "1"), ("", "9")]),
        ("late", 3, [("001", "8"), ("003", "2")]),
        ("same time", 1, [("001", "4"), ("002", "7")]),
        ("between", 2, [("002", "0"), ("003", "3")]),
    ]
    shop.store(
        stock_feed=[
            make_feed_row(*row, name, age) for name, age, rows in drops for row in rows
        ],
        catalog_variants=[
            make_variant(1, "001"),
            make_variant(2, "002", inventory_item_id="i1"),
        ],
    )
    register_df = shop.run(
        incremental.stream_stock_inbox, drops_per_batch=size, location="7"
    )
    assert values(register_df, *REGISTER_COLUMNS) == [
        (1, 4, 0, 2, 0, 0, 1, "5"),
        (2, 2, 1, 1, 0, 0, 0, "7"),
        (3, 2, 0, 0, 1, 1, 1, "13"),
        (4, 2, 1, 0, 1, 0, 0, "14"),
    ]
    sent_df = Outbox(shop.spark, str(shop.out / "outbox")).quantities()
    assert [quantity for _, quantity in values(sent_df, "source_seq", "quantity")] == [
        1,
        7,
    ]
    archive_df = read_archive(shop.spark, str(shop.out / "stock_archive"))
    assert set(values(archive_df, "dropped_as")) == {"stock.csv"}


def test_rows_read_per_drop_do_not_grow_with_history(shop):
    shop.store(catalog_variants=[make_variant(1, "1")])
    job = incremental.stream_stock_inbox
    path = shop.root / "drop/stock.csv"
    rows_read = []
    for quantity, barcode_count in enumerate([500, 500, 500, 1, 400], start=1):
        drop_file(
            path, "".join(f"{barcode},{quantity}\n" for barcode in range(barcode_count))
        )
        with measured(shop.spark) as metrics:
            register_df = shop.run(
                job, drop_path=str(path), location="7", settle_seconds=0
            )
        rows_read.append(metrics.rows_read)
    assert rows_read[2] < rows_read[1] + 100
    assert values(register_df, "drop_no", "changed", "stored_units") == [
        (1, 0, "500"),
        (2, 500, "1000"),
        (3, 500, "1500"),
        (4, 1, "1501"),
        (5, 400, "2300"),
    ]
    stock_df = DropRegister(shop.spark, str(shop.out), None, "7").stock.read()
    assert values(stock_df, "quantity") == [3] * 100 + [5] * 400


def test_identical_drops_with_distinct_markers_are_both_registered_across_restart(shop):
    job = incremental.stream_stock_inbox
    path = shop.root / "stock.csv"
    marker = shop.root / "ready"
    options = {"drop_path": str(path), "marker_path": str(marker), "location": "7"}
    drop_file(path, "001,5\n")
    drop_file(marker, '{"id": "monday"}')
    with stopping(DropRegister, after_batch=0):
        shop.run(job, **options)
    drop_file(marker, '{"id": "tuesday"}')
    for _ in range(2):
        register_df = shop.run(job, **options)
        assert values(register_df, "drop_no", "added", "unchanged") == [
            (1, 1, 0),
            (2, 0, 1),
        ]


def test_file_is_not_ingested_until_its_marker_matches(spark, tmp_path):
    path = tmp_path / "stock.csv"
    marker = tmp_path / "ready"
    watcher = DropWatcher(spark, str(path), str(tmp_path / "inbox"), str(marker))
    assert not watcher.take()
    drop_file(path, "001,5\n002,")
    assert not watcher.take()
    for text, age_hours in (
        ('{"id": "a"}', 1),
        ('{"id": "a", "by', 0),
        ('{"id": "a", "bytes": 12}', 0),
    ):
        drop_file(marker, text, RUN_AT - age_hours * HOUR)
        assert not watcher.take()
    drop_file(path, "001,5\n002,7\n")
    assert watcher.take() and not watcher.take() and watcher.offset() == 1


def test_partially_written_file_is_ingested_only_when_complete(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "stock.csv"
    pending_writes = ["001,5\n002,70\n", "001,5\n002,7"]

    def write_next_version(seconds):
        if pending_writes:
            drop_file(path, pending_writes.pop())

    fake_time = SimpleNamespace(
        sleep=write_next_version, monotonic=itertools.count().__next__
    )
    monkeypatch.setattr(drop_path, "time", fake_time)
    drop_file(path, "001,5\n")
    watcher = DropWatcher(spark, str(path), str(tmp_path / "inbox"))
    assert list(watcher.arrivals(seconds=20)) == [1]
    assert values(spark.read.parquet(f"{watcher.inbox}/0*"), "quantity") == ["5", "70"]


def test_cost_replay_resumes_after_failure(shop):
    shop.store(
        catalog_variants=[make_variant(1, sku="27-007-M")],
        cost_sheet=[
            make_cost_row("27", "7", "M", cost)
            for cost in ("1", "2", "3", "4", "5", "TBD")
        ],
    )
    with stopping(ItemCosts, after_batch=0):
        shop.run(incremental.stream_cost_import, batches=2)
    costs_df = shop.run(incremental.stream_cost_import, batches=2)
    assert values(costs_df, *costs_df.columns) == [("i1", "5.0000", 5, 5)]
    assert values(shop.requests(), "source_seq") == [3, 5]


def test_duplicate_charge_is_counted_once_across_restart(shop):
    job = incremental.stream_charge_reconciliation
    charge = make_txn(1, "CHARGE", 7, 30)
    write_to_inbox(
        shop, "ledger_entries", "a", [{"order_number": "7", "customer_no": 305}]
    )
    inbox = write_to_inbox(shop, "balance_txns", "a", [charge])
    assert values(shop.run(job, inbox=inbox), "status") == ["awaiting_invoice"]
    invoice = {"seq": 2, "order_number": "7", "customer_no": 120, "invoice_amount": 30}
    write_to_inbox(shop, "ledger_entries", "b", [invoice])
    write_to_inbox(shop, "balance_txns", "b", [charge])
    with stopping(ChargeReconciliation, after_batch=1):
        shop.run(job, inbox=inbox)
    assert values(shop.run(job, inbox=inbox), "charge_count", "status") == [
        (1, "matched")
    ]


def test_index_ignores_arrival_order_and_saves_only_changes(shop):
    shop.store(barcode_index=[{"barcode": "old", "inventory_item_id": "i0"}])
    variants = [
        make_variant(2, "001", seq=2),
        make_variant(1, "001", seq=1),
        make_variant(3, " ", seq=3),
    ]
    for variant in variants:
        inbox = write_to_inbox(
            shop, "catalog_variants", variant["variant_id"], [variant]
        )
        index_df = shop.run(incremental.stream_barcode_index, inbox=inbox)
    assert values(index_df, *index_df.columns) == [
        ("001", "i2", 2, 2),
        ("old", "i0", None, 0),
    ]
    assert BarcodeIndex(shop.spark, str(shop.out)).table.next_version() == 3


def test_failures_are_counted_by_event_hour_across_restart(shop):
    def make_cost_response(*errors, **fields):
        payload = {"userErrors": [{"message": error} for error in errors]}
        return landed(
            "cost_update", {"data": {"inventoryItemUpdate": payload}}, **fields
        )

    job = incremental.stream_update_failures
    previous_hour = RUN_AT - HOUR
    shop.run(
        job,
        inbox=write_to_inbox(
            shop,
            "landed_files",
            "a",
            [make_cost_response(), make_cost_response("locked")],
        ),
    )
    late_responses = [
        make_cost_response(http_status=429),
        make_cost_response(landed_at=RUN_AT - HOUR / 60),
        landed("payouts"),
    ]
    inbox = write_to_inbox(shop, "landed_files", "b", late_responses)
    with stopping(UpdateFailures, after_batch=1):
        shop.run(job, inbox=inbox)
    hourly_df = shop.run(job, inbox=inbox)
    assert values(hourly_df, *hourly_df.columns) == [
        ("cost_update", previous_hour, 1, 0, 0, 0),
        ("cost_update", RUN_AT, 3, 2, 1, 1),
    ]


def test_batch_cleans_up_scratch_tables(shop):
    scratch_dir = Path(urlparse(scratch_path(shop.spark)).path).parent
    paths_before = set(scratch_dir.iterdir())
    inbox = write_to_inbox(shop, "catalog_variants", "a", [make_variant(1, "001")])
    shop.run(incremental.stream_barcode_index, inbox=inbox)
    assert set(scratch_dir.iterdir()) == paths_before
