"""Streaming jobs over export rows as they land.

Sources are Spark file streams; progress and operator state live in the
checkpoint folder, so a stopped job restarts where it left off, and every
sink write is keyed by the micro-batch id or guarded by an anti join, so a
replayed batch cannot add rows twice. Nothing is dropped for lateness: rows
from old files or with old order dates count like any other.

Exact distinct counts are kept with streaming de-duplication (a key is
emitted the first time it is seen, its state kept in the state store), since
Structured Streaming has no exact distinct aggregate.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import count_rows_where, money_sum
from orderlens.operators import orders as o
from orderlens.sources.tables import read_if_written, table_path
from orderlens.streaming import snapshots

KEY = ["file_id", "source_row"]


def file_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table `name` in `folder`, one file or a folder of files, as they arrive.

    A backlog is cut into micro-batches by number of files or by their size; Spark takes one of the two.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A pattern for just this path: without one the stream takes folders only,
    # and a table may be a single file as well.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def clean_order_lines_stream(spark: SparkSession, landing: str, schema: str,
                             pattern: str = "*.order_export.parquet") -> DataFrame:
    """Export rows arriving as Parquet files in a landing folder, coerced."""
    rows = spark.readStream.schema(schema).option("pathGlobFilter", pattern).parquet(landing)
    return o.clean_order_lines(rows)


def _run(writer, checkpoint: str, until_done: bool) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        query.awaitTermination()


def incremental_clean_load(rows: DataFrame, table: str, checkpoint: str, until_done: bool = True) -> None:
    """Append clean rows to `table` (partitioned by file), each sheet row once.

    Each micro-batch is de-duplicated on (file_id, source_row) and anti-joined
    with the rows already in the table; the table is partitioned by file_id,
    so the anti join reads only the files the batch touches.
    """
    typed = o.clean_order_lines(rows)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        existing = read_if_written(spark, table)
        if existing is not None:
            # Only the files this batch touches can hold its rows already: the
            # range of their ids lets Spark skip the other folders. Mostly a
            # batch brings new files, and its rows needn't be compared at all.
            span = batch.agg(F.min("file_id"), F.max("file_id")).first()
            existing = existing.where(F.col("file_id").between(*span)).select(*KEY)
            if not existing.isEmpty():
                batch = batch.join(existing, KEY, "left_anti")
        o.distinct_rows_by_file(batch).drop("row_block").write.mode("append").partitionBy("file_id").parquet(table)

    _run(typed.writeStream.foreachBatch(write_batch), checkpoint, until_done)


def _key_counts_stream(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """New distinct keys per kind: each (kind, key) is emitted once ever."""
    entries = F.array(*[F.struct(F.lit(k).alias("kind"), c.cast("string").alias("key")) for k, c in keys.items()])
    return (rows.select(F.explode(entries).alias("e")).select("e.*")
            .where(F.col("key").isNotNull()).dropDuplicates(["kind", "key"]))


def running_figures(rows: DataFrame, sums: dict[str, Column], keys: dict[str, Column], state_dir: str,
                    until_done: bool = True) -> None:
    """Keep running totals of `sums` and exact distinct counts of `keys`.

    Two streaming queries share the source: a global aggregation of the sums
    (its state is one row) publishes a snapshot per batch; a de-duplication of
    the keys writes per-batch counts of newly seen keys under the batch id.
    After every batch of either, the combined figures are published as a
    new snapshot under `figures`; `read_figures` combines both on demand.
    The key counts are running totals too, so a batch reads one small
    snapshot, however many batches came before it.
    """
    totals = rows.agg(*[expr.alias(name) for name, expr in sums.items()])
    sum_names, key_names = list(sums), list(keys)

    def publish_figures(spark: SparkSession, version: str) -> None:
        root = os.path.join(state_dir, "figures")
        if snapshots.current_version(root) != version:
            snapshots.publish(read_figures(spark, state_dir, sum_names, key_names), root, version)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        root, version = os.path.join(state_dir, "totals"), f"batch-{batch_id:012d}"
        if snapshots.current_version(root) != version:
            snapshots.publish(batch, root, version)
        publish_figures(batch.sparkSession, f"totals-{batch_id:012d}")

    _run(totals.writeStream.outputMode("complete").foreachBatch(write_totals),
         os.path.join(state_dir, "checkpoints", "totals"), until_done)

    new_keys = _key_counts_stream(rows, keys)

    def write_keys(batch: DataFrame, batch_id: int) -> None:
        root, version = os.path.join(state_dir, "keys"), f"batch-{batch_id:012d}"
        if snapshots.current_version(root) != version:
            counts = batch.select("kind", F.lit(1).cast("long").alias("keys"))
            before = snapshots.read_current(batch.sparkSession, root)
            if before is not None:
                counts = before.unionByName(counts)
            # One row a kind: a single task adds them up and writes them.
            snapshots.publish(counts.groupBy("kind").agg(F.sum("keys").alias("keys")).coalesce(1), root, version)
        publish_figures(batch.sparkSession, f"keys-{batch_id:012d}")

    _run(new_keys.writeStream.foreachBatch(write_keys), os.path.join(state_dir, "checkpoints", "keys"), until_done)


def read_figures(spark: SparkSession, state_dir: str, sums: list[str], keys: list[str]) -> DataFrame:
    """One row: the latest totals and the exact distinct count per key kind."""
    totals = snapshots.read_current(spark, os.path.join(state_dir, "totals"))
    if totals is None:
        totals = spark.range(1).select(*[F.lit(None).cast("double").alias(s) for s in sums])
    seen = snapshots.read_current(spark, os.path.join(state_dir, "keys"))
    if seen is not None:
        counted = seen.groupBy().pivot("kind", keys).agg(F.sum("keys"))
    else:
        counted = spark.range(1).select(*[F.lit(None).cast("long").alias(k) for k in keys])
    return totals.crossJoin(counted.select(*[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in keys]))


def overall_sums(rows: DataFrame) -> dict[str, Column]:
    rev, mar = o.revenue(rows), o.margin(rows)
    return {
        "sum_revenue": money_sum(rev) if rev is not None else F.lit(0.0),
        "sum_margin": money_sum(mar) if mar is not None else F.lit(0.0),
        "sum_logistics_margin": money_sum(o.logistics_margin(rows)),
    }


def risk_sums(rows: DataFrame) -> dict[str, Column]:
    return {"refund_rows": count_rows_where(o.refund_flag(rows)), "late_rows": count_rows_where(o.late_flag(rows))}


def vendor_totals_stream(rows: DataFrame, output: str, checkpoint: str, until_done: bool = True) -> None:
    """Running per-vendor totals; changed vendors are upserted into `output`.

    The aggregation runs in update mode, so each batch carries only the
    vendors whose totals changed; they replace their old rows in a new
    snapshot of the (one row per vendor) output table.
    """
    rev, mar = o.revenue(rows), o.margin(rows)
    totals = rows.groupBy(F.col("vendor")).agg(
        F.count(F.lit(1)).alias("rows"),
        (money_sum(rev) if rev is not None else F.lit(0.0)).alias("revenue"),
        (money_sum(mar) if mar is not None else F.lit(0.0)).alias("margin"),
        count_rows_where(o.late_flag(rows)).alias("late_rows"),
        count_rows_where(o.refund_flag(rows)).alias("refund_rows"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"batch-{batch_id:012d}"
        if snapshots.current_version(output) == version:
            return  # a replay of a batch whose upsert already became current
        current = snapshots.read_current(spark, output)
        if current is None:
            merged = batch
        else:
            kept = current.alias("c").join(batch.select("vendor").alias("b"),
                                           F.col("c.vendor").eqNullSafe(F.col("b.vendor")), "left_anti")
            merged = kept.unionByName(batch)
        snapshots.publish(merged, output, version)

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, until_done)
