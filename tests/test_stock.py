"""End-to-end tests for the stock sync, stock audit and barcode index jobs."""

import gzip
import json
from unittest import mock

import pytest
from pyarrow import parquet

from tests.measures import measured
from tests.shop import (
    DAY,
    HOUR,
    RUN_LABEL,
    drop_file,
    make_feed_row,
    make_list_rows,
    read_export_text,
    values,
    make_variant,
)
from tillbook.operators import sizing
from tillbook.plans.catalog import barcodes
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.stock import audit
from tillbook.plans.stock.sync import (
    stock_sync,
    stock_sync_indexed,
    stock_update_outbox,
)
from tillbook.sinks import stock_files

FEED = "001,5\n001, 7,x\n002,5.0\n999,1\n,4\n999,2\n888\n"


@pytest.fixture
def stocked(shop):
    codes = ("001", "001", "002", "003", "004")
    shop.store(
        catalog_variants=[
            make_variant(number, code) for number, code in enumerate(codes, start=1)
        ],
        control_lines=make_list_rows("whitelist", " 004")
        + make_list_rows("locations", "", "77", "88"),
    )
    return shop


def archived_files(shop):
    archive_df = stock_files.read_archive(shop.spark, str(shop.out / "stock_archive"))
    return set(values(archive_df, "dropped_as"))


def test_sync_applies_reports_and_archives_feed_file(stocked):
    folder = drop_file(stocked.root / "drop/a.csv", FEED)
    updates_df = stocked.run(stock_sync, feed_folder=folder)
    assert values(updates_df, "inventory_item_id", "quantity") == [("i1", 7), ("i2", 7)]
    quarantined = values(stocked.table(stock_sync, "quarantine"), "barcode", "reason")
    assert quarantined == [("002", "bad_quantity"), ("888", "short_row")]
    level = {
        "inventoryItemId": "i1",
        "locationId": "gid://shop/Location/77",
        "quantity": 7,
    }
    assert json.loads(values(stocked.requests(), "payload")[0])["input"] == {
        "reason": "correction",
        "referenceDocumentUri": "logistics://update/001",
        "setQuantities": [level],
    }
    unknown_path = stocked.path(stock_sync, "unknown_barcodes.csv/file_name=a.csv")
    assert read_export_text(unknown_path) == '999\n""\n999\n'
    digest_df = stocked.table(stock_sync, "digest")
    assert values(digest_df, "unknown_rows", "unknown_barcodes_path") == [
        (3, str(unknown_path))
    ]
    assert archived_files(stocked) == {"a.csv"}
    assert (stocked.root / "drop/a.csv").exists()


def test_sync_processes_each_file_once_when_name_is_reused(stocked):
    folder = drop_file(stocked.root / "drop/a.csv", "003,1\n002,1\n", RUN_AT - DAY)
    stocked.run(stock_sync, feed_folder=folder)
    assert stocked.run(stock_sync, feed_folder=folder, run_at=RUN_AT + HOUR).isEmpty()
    drop_file(stocked.root / "drop/a.csv", "003,1\n", RUN_AT)
    assert stocked.run(stock_sync, feed_folder=folder, run_at=RUN_AT + DAY).count() == 1
    assert values(stocked.requests(), "subject_id") == ["i3", "i4", "i4"]
    orphans_df = stocked.report(
        audit.stock_audit, archive=str(stocked.out / "stock_archive")
    )
    assert set(values(orphans_df, "barcode")) == {"001", "002", "004"}


def test_sync_does_not_reopen_archived_files(stocked):
    folder = drop_file(
        stocked.root / "drop/a.csv.gz", gzip.compress(b"002,1\n"), RUN_AT - DAY
    )
    stocked.run(stock_sync, feed_folder=folder)
    # Corrupt the file but keep its name and modification time, so that reopening it would fail.
    drop_file(stocked.root / "drop/a.csv.gz", b"not gzip", RUN_AT - DAY)
    drop_file(stocked.root / "drop/b [1]%.csv", "003,1\n")
    updates_df = stocked.run(stock_sync, feed_folder=folder, run_at=RUN_AT + HOUR)
    assert values(updates_df, "barcode", "file_name") == [("003", "b [1]%.csv")]


def test_audit_reads_only_latest_archived_file(stocked):
    older_rows = [
        make_feed_row("001", "1", f"{age}.csv", age) for age in range(1, 9)
    ] * 500
    stocked.store(stock_feed=[make_feed_row("002", "1", "new [*].csv"), *older_rows])
    stocked.run(stock_sync)
    with measured(stocked.spark) as metrics:
        orphans_df = stocked.report(
            audit.stock_audit, archive=str(stocked.out / "stock_archive")
        )
    assert metrics.rows_read < 200
    assert set(values(orphans_df, "barcode")) == {"001", "003", "004"}


def test_retry_defers_files_that_arrived_after_failure(stocked):
    folder = drop_file(stocked.root / "drop/a.csv", "002,1\n", RUN_AT - DAY)
    failing_write = mock.patch.object(
        stock_files, "write_digest", side_effect=OSError("disk full")
    )
    with failing_write, pytest.raises(OSError, match="disk full"):
        stocked.run(stock_sync, feed_folder=folder)
    assert not archived_files(stocked)
    drop_file(stocked.root / "drop/b.csv", "003,1\n")
    stocked.run(stock_sync, feed_folder=folder)
    assert archived_files(stocked) == {"a.csv"}
    assert values(stocked.requests(), "subject_id") == ["i3"]


def test_strict_sync_rejects_entire_file_with_invalid_rows(stocked):
    drop_file(stocked.root / "drop/bad.csv", FEED)
    drop_file(stocked.root / "drop/clean.csv", "002,1\n")
    folder = drop_file(stocked.root / "drop/good.csv", "001,9\n\n 003,2\n")
    updates_df = stocked.run(stock_sync_indexed, feed_folder=folder)
    assert values(updates_df, "inventory_item_id", "quantity") == [("i2", 9), ("i3", 1)]
    rejected_df = stocked.table(stock_sync_indexed, "refused_files")
    assert values(rejected_df, "file_name", "faulty_rows") == [("bad.csv", 2)]
    digest_df = stocked.table(stock_sync_indexed, "digest")
    assert values(digest_df, "file_name", "unknown_rows") == [
        ("clean.csv", 0),
        ("good.csv", 1),
    ]
    assert archived_files(stocked) == {"clean.csv", "good.csv"}


@pytest.mark.parametrize("job", [stock_sync_indexed, stock_update_outbox])
def test_no_updates_without_location(stocked, job):
    stocked.store(
        stock_feed=[make_feed_row("001", "5")],
        control_lines=make_list_rows("locations", " "),
    )
    assert stocked.run(job).isEmpty()
    assert stocked.requests().isEmpty()
    assert not archived_files(stocked)


def test_outbox_keeps_duplicate_rows_and_is_idempotent_across_runs(stocked):
    stocked.store(stock_feed=[make_feed_row("001", "5")] * 2)
    keys = values(stocked.run(stock_update_outbox), "request_key")
    stocked.run(stock_update_outbox, run_at=RUN_AT + HOUR)
    assert len(set(keys)) == 4
    assert values(stocked.requests(), "request_key") == keys


def test_skewed_barcode_requests_are_split_across_write_tasks(stocked, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    stocked.store(
        stock_feed=[make_feed_row("001", "5", f"{age}.csv", age) for age in range(3)]
        * 1_000
    )
    with measured(stocked.spark) as metrics:
        requests_df = stocked.run(stock_update_outbox)
    assert max(metrics.by_task("Output", "Records Written")) < 3_000
    row_counts = [
        parquet.read_metadata(f).num_rows
        for f in (stocked.out / "outbox").rglob("*.parquet")
    ]
    assert sum(row_counts) == 6_000 and max(row_counts) < 600
    assert values(stocked.requests(), "request_key") == values(
        requests_df, "request_key"
    )


def test_sync_then_audit_resumes_after_completed_sync(stocked):
    folder = drop_file(stocked.root / "drop/a.csv", FEED)
    stocked.run(stock_sync, feed_folder=folder)
    result_df = stocked.run(audit.stock_sync_then_audit, feed_folder=folder)
    assert values(result_df, "inventory_item_id", "quantity_after", "set_by") == [
        ("i1", 7, "feed"),
        ("i2", 7, "feed"),
        ("i3", 3, "none"),
        ("i4", 0, "audit"),
        ("i5", 3, "none"),
    ]
    assert values(stocked.requests(), "subject_id") == ["i1", "i2", "i4"]


def test_audit_reports_and_queues_each_zeroed_item_once(stocked):
    feed_rows = [
        make_feed_row("001", "n/a"),
        make_feed_row("002", None),
        make_feed_row("003", "1", "old.csv", 1),
    ]
    stocked.store(stock_feed=feed_rows)
    for run_at in (RUN_AT, RUN_AT + HOUR):
        stocked.run(audit.stock_audit, run_at=run_at)
    zeroed_csv = read_export_text(
        stocked.path(audit.stock_audit, f"zeroed-{RUN_LABEL}.csv")
    )
    assert zeroed_csv == "SKU,Barcode,Original Inventory Quantity\n,003,3\n"
    assert values(
        stocked.table(audit.stock_audit, "digest"), "message", "high_priority"
    ) == [
        ("SKU: , Barcode: 003, Original Quantity: 3", True),
        ("SKU: , Barcode: 004, Inventory Quantity: 3", True),
        ("a.csv", True),
    ]
    assert values(stocked.requests(), "subject_id") == ["i4"]


@pytest.mark.parametrize("job", [audit.stock_audit, audit.stock_audit_digest])
def test_audit_skips_empty_or_missing_snapshot(stocked, job):
    stocked.store(
        stock_feed=[
            make_feed_row(" ", "5"),
            make_feed_row("001", "5", "older.csv", days_ago=1),
        ]
    )
    assert stocked.run(job).isEmpty()
    assert stocked.run(job, archive=str(stocked.root / "missing")).isEmpty()
    drop_file(stocked.root / "drop/z.csv", FEED, RUN_AT - DAY)
    assert stocked.run(
        job, feed_folder=drop_file(stocked.root / "drop/a.csv", "")
    ).isEmpty()
    assert not stocked.out.exists()


def test_index_keeps_retired_barcodes_and_is_saved_only_on_change(stocked):
    stocked.store(barcode_index=[{"barcode": "777", "inventory_item_id": "i9"}])
    job = barcodes.barcode_index_refresh
    index_path = stocked.out / "barcode_index"
    assert values(stocked.run(job), "change") == ["inserted"] * 4 + ["kept"]
    assert (
        values(stocked.run(job, run_at=RUN_AT + HOUR), "change")
        == ["kept"] + ["unchanged"] * 4
    )
    assert len(list(index_path.iterdir())) == 1

    stocked.store(catalog_variants=[make_variant(8, "001")])
    stocked.run(job, run_at=RUN_AT + 2 * HOUR)
    merged_df = stocked.report(job, index_path=str(index_path))
    assert values(merged_df, "previous_item_id") == ["i3", "i4", "i5", "i8", "i9"]
    initial_load_df = stocked.report(job, index_path=str(stocked.root / "missing"))
    assert values(initial_load_df, "change") == ["inserted"]


def test_catalog_exports_include_headers(shop):
    shop.store(
        catalog_variants=[
            make_variant(2, "01", product_id="p"),
            make_variant(1, " ", product_id="p"),
        ]
    )
    assert values(shop.run(barcodes.barcode_census), "barcode", "total_barcodes") == [
        ("01", 1)
    ]
    assert (
        read_export_text(shop.path(barcodes.barcode_census, "barcodes.csv"))
        == "Barcode\n01\n"
    )
    job = barcodes.product_variant_list
    shop.run(job, product_ids=["p", "gone"])
    assert (
        read_export_text(shop.path(job, "variants.csv"))
        == "Variant ID,Barcode\nv2,01\nv1, \n"
    )
    assert values(shop.table(job, "not_found"), "product_id") == ["gone"]
