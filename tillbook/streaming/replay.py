"""Replay stored tables through a streaming job to backfill its state."""

import json
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, unix_micros

from tillbook import storage
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.running import with_row_number
from tillbook.sources.drop_path import CompletionMarker
from tillbook.sources.stock_feed import format_stock_line
from tillbook.streaming.drops import DropRegister
from tillbook.streaming.job import StreamJob, create_inbox_reader


class ReplayInput(NamedTuple):
    """Historical rows and a numeric column that defines their arrival order."""

    rows: DataFrame
    arrival: Column


def _split_into_batches(
    replay_input: ReplayInput, batches: int, output_dir: str
) -> None:
    arrival = replay_input.arrival.cast("double")
    probabilities = [index / batches for index in range(1, batches)]
    arrivals = replay_input.rows.select(arrival.alias("arrival"))
    boundaries = (
        arrivals.approxQuantile("arrival", probabilities, 0.01) if probabilities else []
    )
    batch_index = sum(
        ((arrival > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    writer = replay_input.rows.withColumn("batch", batch_index).write.partitionBy(
        "batch"
    )
    storage.write_once(replay_input.rows.sparkSession, output_dir, writer.parquet)


def replay(job: StreamJob, *inputs: ReplayInput, batches: int) -> DataFrame:
    """Replay historical inputs through a job in the given number of batches and return its result.

    Rows are staged once, unmodified and partitioned by batch. Each partition is then moved into the
    job's inbox with a single rename, which preserves batch order and lets an interrupted replay resume.
    """
    spark = job.spark
    input_dirs = [job.path("replay", str(index)) for index in range(len(inputs))]
    streams = []
    for replay_input, input_dir in zip(inputs, input_dirs, strict=True):
        _split_into_batches(replay_input, batches, f"{input_dir}/waiting")
        storage.touch(spark, f"{input_dir}/inbox/_open")
        streams.append(
            create_inbox_reader(spark)
            .schema(replay_input.rows.schema)
            .parquet(f"{input_dir}/inbox")
        )
    with job.running(*streams) as process_available:
        for batch_index in range(batches):
            for input_dir in input_dirs:
                if storage.exists(
                    spark, staged_path := f"{input_dir}/waiting/batch={batch_index}"
                ):
                    storage.move(
                        spark, staged_path, f"{input_dir}/inbox/batch-{batch_index}"
                    )
            process_available()
    return job.result()


def _write_drops(feed: DataFrame, output_dir: str) -> None:
    """Recreate each CSV file of a stored feed in a partition named by arrival order and timestamp."""
    files = feed.groupBy("file_name").agg(
        F.min("seq").alias("arrival"), unix_micros(F.max("dropped_at")).alias("micros")
    )
    drops = with_row_number(files, "number", order=["arrival"]).select(
        "file_name", format_string("%09d_%d", "number", "micros").alias("drop")
    )
    lines = skew_safe_join(feed, drops, ["file_name"]).orderBy("drop", "seq")
    lines.select(format_stock_line(), "drop").write.partitionBy("drop").text(output_dir)


def replay_drops(job: DropRegister, feed: DataFrame, drops_per_batch: int) -> DataFrame:
    """Replay a stored feed as ERP file drops to a single path and return the job's register.

    Each file overwrites the previous one and is followed by a completion marker. An interrupted
    replay resumes after the last ingested drop.
    """
    spark = job.spark
    scratch_dir = storage.scratch_path(job.spark)
    watcher = job.source(
        f"{scratch_dir}/stock.csv", marker=f"{scratch_dir}/stock.ready"
    )
    _write_drops(feed, f"{scratch_dir}/files")
    with job.running(job.taken()) as process_available:
        for drop_dir in storage.list_folder(spark, f"{scratch_dir}/files")[
            watcher.offset() :
        ]:
            drop_no, epoch_micros = map(
                int, drop_dir.name.removeprefix("drop=").split("_")
            )
            part_files = storage.list_folder(spark, drop_dir.path)
            storage.concatenate(
                spark, [(p.path, 0) for p in part_files], watcher.path, overwrite=True
            )
            dropped_at = datetime.fromtimestamp(0, UTC) + timedelta(
                microseconds=epoch_micros
            )
            marker = CompletionMarker(
                drop_dir.name, sum(p.size for p in part_files), dropped_at.isoformat()
            )
            storage.write_text(
                spark, watcher.marker, json.dumps(marker._asdict()), overwrite=True
            )
            if not watcher.take():
                raise OSError(f"drop {drop_no} did not arrive whole at {watcher.path}")
            if drop_no % drops_per_batch == 0:
                process_available()
    return job.result()
