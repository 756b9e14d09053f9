"""Tests for the stock file and catalog barcode reports, with hand-computed expected values."""

from pathlib import Path

import pytest

from tests.shop import (
    DAY,
    all_values,
    make_feed_row,
    make_line_item,
    make_list_rows,
    order,
    read_export_text,
    values,
    make_variant,
)
from tillbook.plans.catalog import barcodes
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.stock import reports, sync

SPECIAL_CHARS_FILE_NAME = "stock#1=%:[é] +.csv"


@pytest.fixture
def two_files(shop):
    rows = [
        (" 001", "+5"),
        ("9", "007"),
        ("", "1"),
        ("9", "2"),
        ("8", "5.0"),
        ("8", None),
    ]
    clean_rows = [make_feed_row("001", "1"), make_feed_row(None, None)]
    shop.store(
        stock_feed=[
            *(make_feed_row(*row, SPECIAL_CHARS_FILE_NAME) for row in rows),
            *clean_rows,
        ],
        catalog_variants=[
            make_variant(1, "001"),
            make_variant(2, "001"),
            make_variant(3, " 9"),
        ],
    )
    return shop


@pytest.fixture
def four_days(shop):
    """Store four stock files, keyed by age in days. The second-newest file arrives last."""
    levels_by_age = {3: "a=9 b=1", 2: "a=9", 0: "a=0 a=3 b=1 c=x d=4", 1: "a=6 b=1 c=2"}
    shop.store(
        stock_feed=[
            make_feed_row(*level.split("="), f"{age}.csv", age)
            for age, levels in levels_by_age.items()
            for level in levels.split()
        ]
    )
    return shop


def test_validation_classifies_rows_and_files(two_files):
    job = sync.stock_feed_validation
    assert [row[2:] for row in all_values(two_files.run(job))] == [
        ("001", 5, "valid", False),
        ("9", 7, "valid", False),
        ("", 1, "valid", False),
        ("9", 2, "valid", False),
        ("8", None, "bad_quantity", False),
        ("8", None, "short_row", False),
        ("001", 1, "valid", True),
        (None, None, "empty_line", True),
    ]
    assert values(two_files.table(job, "valid_rows"), "quantity") == [1, 1, 2, 5, 7]
    assert values(two_files.table(job, "quarantine"), "seq", "quantity", "reason") == [
        (5, "5.0", "bad_quantity"),
        (6, None, "short_row"),
        (8, None, "empty_line"),
    ]


def test_unknown_barcodes_are_exported_only_for_affected_files(two_files):
    unmatched_df = two_files.run(sync.stock_unknown_barcodes)
    rows = values(unmatched_df, "feed_seq", "report_pos", "barcode")
    assert rows == [(2, 0, "9"), (3, 1, ""), (4, 2, "9")]
    (folder,) = two_files.path(
        sync.stock_unknown_barcodes, "unknown_barcodes.csv"
    ).glob("file*")
    assert read_export_text(folder) == '9\n""\n9\n'


def test_digest_export_path_handles_special_characters_in_file_name(two_files):
    assert all_values(two_files.run(sync.stock_sync_digest)) == [
        ("a.csv", RUN_AT, 2, 1, 0, 1, 0, False),
        (SPECIAL_CHARS_FILE_NAME, RUN_AT, 6, 1, 3, 2, 2, True),
    ]
    (path,) = values(
        two_files.table(sync.stock_sync_digest, "digest"), "unknown_barcodes_path"
    )
    assert read_export_text(Path(path)) == '9\n""\n9\n'


def test_snapshot_changes_compare_two_latest_files(four_days):
    assert all_values(four_days.report(reports.stock_snapshot_changes)) == [
        ("a", 6, 3, "changed"),
        ("c", 2, None, "removed"),
        ("d", None, 4, "added"),
    ]


def test_history_period_stays_open_when_file_omits_barcode(four_days):
    assert all_values(
        four_days.run(reports.stock_level_history).filter("barcode < 'c'")
    ) == [
        ("a", 1, 9, RUN_AT - 3 * DAY, RUN_AT - DAY, 2),
        ("a", 2, 6, RUN_AT - DAY, RUN_AT, 1),
        ("a", 3, 3, RUN_AT, None, 1),
        ("b", 1, 1, RUN_AT - 3 * DAY, None, 3),
    ]


def test_forecasts_require_three_days_and_are_clamped_at_zero(four_days):
    forecasts_df = four_days.report(reports.stock_depletion_forecast)
    assert all_values(forecasts_df) == [("a", 4, -2.1, 0.0), ("b", 3, 0.0, 1.0)]


def test_frequent_unknown_barcodes_detects_placeholders(shop):
    codes = [" NOUPC"] * 50 + [""] * 3 + ["001"] * 99 + [f"rare{n}" for n in range(247)]
    shop.store(
        stock_feed=[make_feed_row(code, "1") for code in codes],
        catalog_variants=[make_variant(1, "001")],
    )
    placeholders_df = shop.report(reports.frequent_unknown_barcodes)
    assert all_values(placeholders_df) == [("", 3, 300), ("NOUPC", 50, 300)]


def test_suggestions_allow_edit_distance_one_and_exclude_transpositions(shop):
    shop.store(
        stock_feed=[
            make_feed_row(code, "1")
            for code in "123 123 0124 01233 0132 77 0123".split()
        ],
        catalog_variants=[
            make_variant(1, "0123"),
            make_variant(2, "0123"),
            make_variant(3, "77 "),
        ],
    )
    assert all_values(shop.report(reports.unknown_barcode_suggestions)) == [
        ("01233", "0123", 1, 1, "v1"),
        ("0124", "0123", 1, 1, "v1"),
        ("123", "0123", 1, 2, "v1"),
        ("77", "77", 0, 1, "v3"),
    ]


def test_stock_is_allocated_to_oldest_order_first(shop):
    shop.store(
        shop_orders=[
            order(
                1,
                lines=[
                    make_line_item("1", 3),
                    make_line_item("2", 1),
                    make_line_item("1", 0),
                ],
            ),
            order(2, lines=[make_line_item("1", 4)], created_at=RUN_AT - DAY),
        ],
        catalog_variants=[make_variant(1, "001"), make_variant(2, "002")],
        stock_feed=[
            make_feed_row("001", "5"),
            make_feed_row("002", "-2"),
            make_feed_row("001", "9", "old", 1),
        ],
    )
    assert all_values(shop.report(reports.picking_shortages)) == [
        ("o1", 0, "001", 3, 5, 1, 2),
        ("o1", 1, "002", 1, 0, 0, 1),
        ("o2", 0, "001", 4, 5, 4, 0),
    ]


def test_drift_is_measured_against_the_last_level_sent(four_days):
    four_days.store(
        catalog_variants=[
            make_variant(1, "a"),
            make_variant(2, "c"),
            make_variant(3, "z"),
        ]
    )
    drift_df = four_days.report(reports.stock_drift)
    assert all_values(drift_df) == [("v2", "i2", "c", "1.csv", 3, 2, 1)]


def test_whitelist_usage_classifies_each_entry(four_days):
    four_days.store(
        catalog_variants=[
            make_variant(1, "c"),
            make_variant(2, "p"),
            make_variant(3, "q", inventory_quantity=0),
        ],
        control_lines=make_list_rows("whitelist", "c", " p", "p", "q", "r", ""),
    )
    assert all_values(four_days.report(reports.whitelist_usage)) == [
        ("c", "listed_by_erp", 3),
        ("p", "protecting", 3),
        ("q", "nothing_on_sale", 0),
        ("r", "not_in_catalog", 0),
    ]


def test_search_returns_first_exact_match(shop):
    shop.store(
        catalog_variants=[
            make_variant(2, "01"),
            make_variant(1, "01"),
            make_variant(3, " 2"),
        ]
    )
    result_df = shop.report(
        barcodes.barcode_search, barcodes=["01 ", "01", " 2", "1", ""]
    )
    missing = [(code, False, None, None) for code in "12"]
    assert all_values(result_df) == [("01", True, "p2", "v2"), *missing]


def test_duplicate_and_padded_barcodes_conflict_and_link_products(shop):
    shop.store(
        catalog_variants=[
            make_variant(3, "a"),
            make_variant(2, "a ", available_for_sale=None),
            make_variant(9, "\tb", product_id="p2"),
            make_variant(1, "b"),
            make_variant(4, "A"),
            make_variant(5, " "),
            make_variant(6, " "),
        ]
    )
    assert all_values(shop.report(barcodes.barcode_conflicts)) == [
        ("a", 2, 2, 1, 1, "i3", "i2"),
        ("b", 2, 2, 1, 2, "i9", "i1"),
    ]
    assert all_values(shop.report(barcodes.linked_product_groups)) == [
        *((f"p{number}", "p1", 3) for number in (1, 2, 3)),
        *((f"p{number}", f"p{number}", 1) for number in (4, 5, 6)),
    ]
