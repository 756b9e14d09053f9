"""Sync the stored barcode index with the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators.catalog import merge_index
from tillbook.schemas import BARCODE_INDEX_SCHEMA
from tillbook.sinks.keyed_table import KeyedTable, is_plain_table
from tillbook.sinks.run import Run
from tillbook.sources.tables import Tables
from tillbook.storage import load_table


def refresh_index(
    run: Run,
    tables: Tables,
    index_path: str | None,
    variants_df: DataFrame | None = None,
) -> DataFrame:
    """Merge the catalog into the index, save any changes, and return the merged rows.

    A missing index at ``index_path`` is treated as empty. A plain Parquet table there seeds the
    index and is not modified; later versions are written to ``<index_path>.versions``. Without a
    path, the index is stored in the output folder and seeded from the ``barcode_index`` table.
    """
    path = index_path or run.shared("barcode_index")
    if is_plain_table(run.spark, path):
        path = f"{path.rstrip('/')}.versions"
    index = KeyedTable(run.spark, path, BARCODE_INDEX_SCHEMA, ["barcode"])
    if version := index.next_version():
        existing_df = index.read()
    elif index_path:
        existing_df = load_table(run.spark, index_path, BARCODE_INDEX_SCHEMA)
    else:
        existing_df = tables.optional("barcode_index")
    catalog_df = tables["catalog_variants"] if variants_df is None else variants_df
    merged_df = run.table("index_changes", merge_index(existing_df, catalog_df))
    changes_df = merged_df.filter(col("change").isin("inserted", "updated"))

    def save_index() -> None:
        if version:
            index.upsert(changes_df, version)
        else:
            index.replace(merged_df, version)

    if not changes_df.isEmpty():
        run.once("index_saved", save_index)
    return merged_df
