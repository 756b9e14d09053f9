"""Tests for sink and source round trips and the underlying storage guarantees."""

import csv
import io
import random
from pathlib import Path
from unittest import mock

import pytest
import regex
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import floor, lit

from tests.measures import NO_BROADCAST_CONF, measured
from tests.shop import HOUR, drop_file, values
from tillbook import storage
from tillbook.functions.text import WHITE_SPACE, csv_fields, strip
from tillbook.plans.defaults import RUN_AT
from tillbook.sinks.files import CsvLayout
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.sinks.logs import KeyLog
from tillbook.sources.ledger import read_ledger
from tillbook.sources.stock_feed import read_stock_feed
from tillbook.sources.text import read_lines

LAYOUT = CsvLayout({"text": "Text, quoted", "seq": "No"}, ["seq"])


def make_random_texts(count: int, alphabet: str) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(count)]


def as_csv(*cells) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def test_strip_removes_exactly_unicode_whitespace(spark):
    candidate_chars = "".join(map(chr, range(0x3100)))
    assert "".join(regex.findall(r"\p{White_Space}", candidate_chars)) == WHITE_SPACE
    texts = make_random_texts(500, f"{WHITE_SPACE}!a~\x7fé\x1f\N{ZERO WIDTH SPACE}")
    df = spark.createDataFrame(list(enumerate(texts)), "seq int, text string")
    stripped = values(df.withColumn("text", strip("text")), "seq", "text")
    assert [text for _, text in stripped] == [text.strip(WHITE_SPACE) for text in texts]


def test_csv_fields_round_trips_csv_writer_output(spark):
    texts = [*make_random_texts(299, 'a ,"\\é'), '",' * 100_000]
    rows = [texts[i : i + 3] for i in range(0, len(texts), 3)]
    df = spark.createDataFrame([(as_csv(*row),) for row in rows], "line string")
    assert [fields for (fields,) in df.select(csv_fields("line")).collect()] == rows


def test_read_lines_preserves_order_across_partitions_and_files(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    drop_file(
        tmp_path / "z old+1%.txt", "".join(f"{n}\n" for n in range(900)), RUN_AT - HOUR
    )
    drop_file(tmp_path / "a.txt", "".join(f"{n}\r\n" for n in range(900, 1_500)))
    lines = values(read_lines(spark, str(tmp_path)), "seq", "line", "file_name")
    assert lines == [
        (n, str(n), "z old+1%.txt" if n < 900 else "a.txt") for n in range(1_500)
    ]


def test_stock_feed_preserves_raw_field_values(spark, tmp_path):
    drop_file(tmp_path / "a.csv", '007, 5 \n\n8\n,\n"a,b",1,x,y\n')
    feed_rows = values(
        read_stock_feed(spark, str(tmp_path)), "seq", "barcode", "quantity", "extra"
    )
    assert [row[1:] for row in feed_rows] == [
        ("007", " 5 ", None),
        (None, None, None),
        ("8", None, None),
        ("", "", None),
        ("a,b", "1", "x,y"),
    ]


def test_read_ledger_passes_jdbc_options(spark):
    jdbc_df = spark.sql("SELECT 1 AS SEQ, 1001 AS ORDER_NUMBER, 120 AS CUSTOMER_NO")
    with mock.patch.object(DataFrameReader, "load", return_value=jdbc_df) as mock_load:
        ledger_df = read_ledger(spark, "jdbc:example://erp", {"dbtable": "invoices"})
    mock_load.assert_called_once_with(
        format="jdbc", url="jdbc:example://erp", dbtable="invoices"
    )
    assert values(ledger_df, *ledger_df.columns) == [(1, "1001", 120, None, None)]


def test_writes_are_atomic_and_do_not_overwrite(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise OSError("disk full")

    target_path = str(tmp_path / "table")
    with pytest.raises(OSError, match="disk full"):
        storage.write_once(spark, target_path, write_then_fail)
    assert storage.list_folder(spark, str(tmp_path)) == []
    assert storage.save_table(spark.range(2), target_path).count() == 2
    assert storage.save_table(spark.range(9), target_path).count() == 2
    assert storage.load_table(spark, str(tmp_path), "id bigint").count() == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = storage.materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(checkpoint_dir).name in Path(file).parts


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(mock_spark)


def test_keyed_table_upserts_and_compacts_changes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], most_changes=2
    )
    assert table.read().isEmpty()
    for version in (0, 1, 2, 2, 3):
        changes_df = spark.range(version, version + 2).withColumn(
            "version", lit(version)
        )
        table.upsert(changes_df, version)
    assert values(table.read(), "id", "version") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert values(table.read(before=2), "id", "version") == [(0, 0), (1, 1), (2, 1)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_key_log_prunes_partitions_by_incoming_keys(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONF)
    log = KeyLog(str(tmp_path / "log"), "id", lambda key: floor(key / 100))
    for keys_df in (spark.range(1_000), spark.range(998, 1_002), spark.range(0)):
        log.append(keys_df)
    assert values(spark.read.parquet(log.path), "id") == list(range(1_002))
    new_keys_df = log.unlogged(spark.range(1_001, 1_005))
    assert (
        len({Path(file).parent for file in new_keys_df.inputFiles() if "/log/" in file})
        == 1
    )
    with measured(spark) as metrics:
        log.append(spark.range(1_001, 1_005))
    assert metrics.rows_read < 20 and "GreaterThanOrEqual(id,1001)" in metrics.plans
    assert values(spark.read.parquet(log.path), "id") == list(range(1_005))


def test_stock_feed_parses_quoted_newlines_like_csv_reader(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    texts = make_random_texts(1_200, 'ab,"\n')
    records = [as_csv(*texts[i : i + 2]) for i in range(0, 1_200, 2)]
    records[::7] = ['12" pipe,5'] * len(records[::7])
    content = "\n".join(records) + "\n"
    drop_file(tmp_path / "a.csv", '"never closed,1\n002,2\n', RUN_AT - HOUR)
    feed_df = read_stock_feed(spark, drop_file(tmp_path / "b.csv", content))
    actual = [list(row[1:]) for row in values(feed_df, "seq", "barcode", "quantity")]
    assert actual == [
        ['"never closed', "1"],
        ["002", "2"],
        *csv.reader(io.StringIO(content)),
    ]
