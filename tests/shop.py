"""Helpers for building small shop datasets, running jobs on them, and reading the job output.

All orders, people and payments in the tests are synthetic.
"""

import json
import os
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.plans.defaults import RUN_AT
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sinks.outbox import Outbox
from tillbook.sources.tables import Tables

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
RUN_LABEL = "20250204-180000"


def _coerce_value(value, kind: pa.DataType):
    """Coerce a value to an Arrow type, so tests can write decimals as numbers or strings."""
    if value is None:
        return None
    if pa.types.is_struct(kind):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in kind
        }
    if pa.types.is_list(kind):
        return [_coerce_value(item, kind.value_type) for item in value]
    return Decimal(str(value)) if pa.types.is_decimal(kind) else value


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows as Parquet with the table's schema. Missing fields are null; ``seq`` starts at 1."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    numbered_rows = [
        {"seq": seq, "file_id": seq} | row for seq, row in enumerate(rows, start=1)
    ]
    typed_rows = [_coerce_value(row, pa.struct(list(schema))) for row in numbered_rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


class Shop:
    """Test harness that runs jobs against an input directory and an output directory."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark, root
        self.data, self.out = root / "data", root / "out"
        self.store(**dict.fromkeys(TABLE_SCHEMAS, ()))

    def store(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            write_table(self.data / f"{name}.parquet", name, rows)

    def report(self, job, **options) -> DataFrame:
        return job(self.spark, str(self.data), **options)

    def run(self, job, **options) -> DataFrame:
        return self.report(job, out=str(self.out), **options)

    def path(self, job, name: str, label: str = RUN_LABEL) -> Path:
        return self.out / job.__name__ / label / name

    def table(self, job, name: str, label: str = RUN_LABEL) -> DataFrame:
        return self.spark.read.parquet(str(self.path(job, name, label)))

    def kept(self, name: str) -> DataFrame:
        return Tables(self.spark, str(self.data), str(self.out / "tables"))[name]

    def requests(self) -> DataFrame:
        return Outbox(self.spark, str(self.out / "outbox")).read()


def drop_file(path: Path, content: str | bytes, modified_at: datetime = RUN_AT) -> str:
    """Write a file with the given modification time and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
    return str(path.parent)


def read_export_text(export_dir: Path) -> str:
    """Return the text of an export's part files, concatenated in file name order."""
    return b"".join(
        part.read_bytes() for part in sorted(export_dir.glob("part-*"))
    ).decode()


def _plain(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return str(value) if isinstance(value, Decimal) else value


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples (scalars for one column), with decimals as strings."""
    rows = df.select(*columns).orderBy(*columns).collect()
    normalized_rows = [tuple(map(_plain, row)) for row in rows]
    return (
        normalized_rows if len(columns) > 1 else [value for (value,) in normalized_rows]
    )


def all_values(df: DataFrame) -> list:
    """Collect all columns using `values`."""
    return values(df, *df.columns)


def make_line_item(barcode="001", quantity=1, unit_price=10, **fields) -> dict:
    return {
        "variant_id": f"v{barcode}",
        "variant": {"barcode": barcode},
        "quantity": quantity,
        "current_quantity": quantity,
        "unit_price": unit_price,
    } | fields


def order(number, **fields) -> dict:
    """Build an order with one line item, created an hour before the run and due for invoicing."""
    return {
        "order_id": f"o{number}",
        "name": f"#{number}",
        "fetched_at": RUN_AT - HOUR,
        "created_at": RUN_AT - HOUR,
        "created_date": RUN_AT.date(),
        "financial_status": "PAID",
        "fulfillment_status": "UNFULFILLED",
        "currency": "USD",
        "lines": [make_line_item()],
    } | fields


def make_variant(number, barcode=None, **fields) -> dict:
    return {
        "product_id": f"p{number}",
        "variant_id": f"v{number}",
        "inventory_item_id": f"i{number}",
        "barcode": barcode,
        "inventory_quantity": 3,
        "available_for_sale": True,
    } | fields


def make_payout(number=1, **fields) -> dict:
    return {
        "payout_id": f"pay{number}",
        "issued_at": RUN_AT - 20 * DAY,
        "issued_date": date(2025, 1, 15),
        "status": "PAID",
        "net": 0,
        "currency": "USD",
    } | fields


def make_txn(number, kind, order_number, amount, **fields) -> dict:
    return {
        "txn_id": f"txn/{number}",
        "txn_date": date(2025, 1, 10),
        "type": kind,
        "order_name": f"#{order_number}",
        "payout_id": "pay1",
        "amount": amount,
    } | fields


def make_feed_row(barcode, quantity, file_name="a.csv", days_ago=0) -> dict:
    dropped_at = RUN_AT - days_ago * DAY
    return dict(
        barcode=barcode, quantity=quantity, file_name=file_name, dropped_at=dropped_at
    )


def make_cost_row(style, clrcde, dim, cost, file_name="costs.csv") -> dict:
    return dict(style=style, clrcde=clrcde, dim=dim, cost=cost, file_name=file_name)


def make_list_rows(list_name: str, *lines: str) -> list[dict]:
    return [{"list_name": list_name, "line": line} for line in lines]


def landed(kind: str, body=None, **fields) -> dict:
    """Build a ``landed_files`` row. The body is serialized as JSON unless it is a string or None."""
    return {
        "kind": kind,
        "file_name": f"{kind}.json",
        "landed_at": RUN_AT,
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | fields


def make_edges(nodes) -> dict:
    return {"edges": [{"node": node} for node in nodes]}
