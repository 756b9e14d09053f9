"""Readers for ERP cost files (CSV or workbook). All cells are read as strings."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.operators.frames import conform_to_schema
from tillbook.operators.running import with_row_number
from tillbook.schemas import COST_COLUMNS, COST_SHEET_SCHEMA
from tillbook.sources import spreadsheets
from tillbook.sources.text import file_name
from tillbook.storage import materialize

cloudpickle.register_pickle_by_value(spreadsheets)

COST_FILE_KIND = "cost_file"
REQUIRED_LABELS = ["STYLE", "CLRCDE", "COST", "DIM"]

_BATCH_ROWS = 10_000
_DECODED_SCHEMA = (
    "file_id bigint, file_name string, row_no int, status string, "
    + ", ".join(f"{name} string" for name in COST_COLUMNS)
)


def decode_cost_files(files: DataFrame) -> DataFrame:
    """Decode cost files into their data rows. A rejected file yields one row with ``row_no`` 0.

    Files are decoded in parallel, each by the task that reads its bytes, because workbooks and
    CSV files with quoted line breaks are not splittable.
    """
    labels = [name.upper() for name in COST_COLUMNS]
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA)))

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for file in zip(*batch.columns, strict=True):
            file_id, name, content = (value.as_py() for value in file)
            status, rows = spreadsheets.read_sheet(
                name, content, labels, REQUIRED_LABELS
            )
            if status != "ok":
                yield file_id, name, 0, status, *[None] * len(labels)
            for row_no, cells in enumerate(rows, start=1):
                yield file_id, name, row_no, status, *cells

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in map(iter_rows, batches):
            while chunk := list(islice(rows, _BATCH_ROWS)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return files.select("file_id", "file_name", "content").mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )


def get_accepted_rows(decoded: DataFrame, first_seq: int = 1) -> DataFrame:
    """Return rows from accepted files in the ``cost_sheet`` schema, numbered by file and row."""
    rows = decoded.where(col("status") == "ok")
    sort_columns = ["file_id", "file_name", "row_no"]
    return conform_to_schema(
        with_row_number(rows, "seq", order=sort_columns, start=first_seq),
        COST_SHEET_SCHEMA,
    )


def refused_files(decoded: DataFrame) -> DataFrame:
    """Return the rejected files with their ``status``."""
    return decoded.where(col("status") != "ok").select("file_id", "file_name", "status")


def read_cost_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read a cost file, folder or glob as one sheet, numbering rows by file modification time.

    Raises ``ValueError`` if any file is rejected.
    """
    file_metadata = {
        "file_id": unix_millis("modificationTime"),
        "file_name": file_name(),
    }
    files = spark.read.format("binaryFile").load(path).withColumns(file_metadata)
    decoded = materialize(decode_cost_files(files))
    if rejected := refused_files(decoded).first():
        raise ValueError(
            f"cost file {rejected.file_name} is refused: {rejected.status}"
        )
    return get_accepted_rows(decoded)
