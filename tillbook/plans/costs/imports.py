"""Match cost sheets to inventory items and update their costs.

Every job here reads ``cost_files`` (a file, folder or glob) if given, and fails on a file that
is unreadable or missing a required column. Otherwise it reads the stored cost sheet.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators import costs
from tillbook.operators.lists import parse_entries
from tillbook.operators.relational import skew_safe_join
from tillbook.plans.defaults import RUN_AT
from tillbook.sinks.cost_files import log_progress, read_progress, write_unmatched_rows
from tillbook.sinks.run import Run
from tillbook.sources.cost_files import read_cost_sheets
from tillbook.sources.tables import Tables
from tillbook.storage import materialize


class _ImportResult(NamedTuple):
    item_costs: DataFrame
    key_outcomes: DataFrame


def _load_cost_sheet(tables: Tables, cost_files: str | None) -> DataFrame:
    return (
        read_cost_sheets(tables.spark, cost_files)
        if cost_files
        else tables["cost_sheet"]
    )


def _run_import(
    run: Run,
    run_at: datetime,
    sheet: DataFrame,
    variants: DataFrame,
    progress: DataFrame,
) -> _ImportResult:
    valid = costs.get_valid_costs(sheet)
    keys = run.table(
        "keys", costs.mark_finished(costs.deduplicate_by_sheet_key(valid), progress)
    )
    matches = run.table(
        "matches", costs.match_items(keys.filter(~col("skipped")), variants)
    )
    outputs = run.tables(
        {
            "item_costs": costs.resolve_final_costs(matches),
            "key_outcomes": costs.key_outcomes(keys, matches),
            "quarantine": costs.get_invalid_costs(sheet),
        }
    )
    outcomes = outputs["key_outcomes"]
    status = col("status")
    unmatched_keys = outcomes.filter(status == "not_found")
    unmatched = costs.to_sheet_rows(
        skew_safe_join(valid, unmatched_keys, costs.SHEET_KEY, "left_semi")
    )
    run.together(
        lambda: run.outbox.set_costs(outputs["item_costs"], run_at),
        lambda: write_unmatched_rows(run, materialize(unmatched)),
    )
    log_progress(run, outcomes.filter(status == "done"))
    return _ImportResult(outputs["item_costs"], outcomes)


def cost_import(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    cost_files: str | None = None,
) -> DataFrame:
    """Normalise the ERP's style codes, match them to SKUs, and set each item's unit cost.

    Completed keys are logged once their requests are queued, and later runs in the same output
    folder skip them. A key includes its file's name, so new costs need a new file name.
    """
    tables = Tables(spark, data_dir)
    run = Run.at(spark, out, "cost_import", run_at)
    run.claim(data_dir, cost_files)
    sheet = _load_cost_sheet(tables, cost_files)
    variants = tables["catalog_variants"]
    result = _run_import(run, run_at, sheet, variants, read_progress(run))
    return result.item_costs.select(
        "inventory_item_id", "cost", *costs.SKU_KEY, "sheet_seq"
    )


def cost_import_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    cost_files: str | None = None,
    progress_file: str | None = None,
) -> DataFrame:
    """Resume an interrupted cost import from its progress log and return each key's status."""
    tables = Tables(spark, data_dir)
    run = Run.at(spark, out, "cost_import_resume", run_at)
    run.claim(data_dir, cost_files, progress_file)
    progress = parse_entries(
        tables.control_list("cost_progress", progress_file), "entry"
    )
    sheet = _load_cost_sheet(tables, cost_files)
    variants = tables["catalog_variants"]
    return _run_import(
        run, run_at, sheet, variants, progress.union(read_progress(run))
    ).key_outcomes


def cost_sheet_normalization(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    cost_files: str | None = None,
) -> DataFrame:
    """Validate every cost row and normalise its ERP codes to a style and colour."""
    sheet = _load_cost_sheet(Tables(spark, data_dir), cost_files)
    run = Run.at(spark, out, "cost_sheet_normalization", run_at)
    run.claim(data_dir, cost_files)
    run.table("quarantine", costs.get_invalid_costs(sheet))
    return costs.normalize(sheet).drop("file_name", "written_cost")


def cost_not_found(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_at: datetime = RUN_AT,
    cost_files: str | None = None,
) -> DataFrame:
    """Export normalised cost rows that match no SKU, in the original cost sheet layout."""
    tables = Tables(spark, data_dir)
    valid = costs.get_valid_costs(_load_cost_sheet(tables, cost_files))
    unmatched = costs.to_sheet_rows(
        costs.find_unmatched_rows(valid, tables["catalog_variants"])
    )
    run = Run.at(spark, out, "cost_not_found", run_at)
    run.claim(data_dir, cost_files)
    rows = run.table("rows", unmatched)
    write_unmatched_rows(run, rows)
    return rows.drop("file_name")


def cost_conflicts(
    spark: SparkSession, data_dir: str, *, cost_files: str | None = None
) -> DataFrame:
    """Find items with conflicting costs within one file, e.g. when dim D also matches DD."""
    tables = Tables(spark, data_dir)
    keys = costs.deduplicate_by_sheet_key(
        costs.get_valid_costs(_load_cost_sheet(tables, cost_files))
    )
    return costs.find_cost_conflicts(
        costs.match_items(keys, tables["catalog_variants"])
    )
