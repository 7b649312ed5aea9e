"""Streaming ingestion of export workbooks as they arrive in a landing folder.

Each micro-batch of newly arrived files is decoded on the executors; its
cells are appended to a cell table partitioned by path and unreadable files
to an error table. Both appends are anti-joined on path with what is already
there, so a batch replayed after a failure adds nothing twice, and the
stream's checkpoint records which files were taken.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_if_written
from orderlens.sources.workbook import decode_workbooks, workbook_cells, workbook_errors


def binary_file_stream(spark: SparkSession, landing: str, pattern: str = "*.xlsx",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Workbooks arriving in a landing folder, as (path, modified_at, length, content)."""
    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select("path", F.col("modificationTime").alias("modified_at"),
                                       "length", "content")


def ingest_workbook_stream(files: DataFrame, cells_table: str, errors_table: str, checkpoint: str,
                           until_done: bool = True) -> None:
    """Land the cells of every arriving workbook once, and list unreadable ones once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_workbooks(batch).persist()
        try:
            cells, errors = workbook_cells(decoded), workbook_errors(decoded)
            landed, listed = read_if_written(spark, cells_table), read_if_written(spark, errors_table)
            if landed is not None:
                cells = cells.join(landed.select("path"), "path", "left_anti")
            if listed is not None:
                errors = errors.join(listed.select("path"), "path", "left_anti")
            cells.write.mode("append").partitionBy("path").parquet(cells_table)
            errors.write.mode("append").parquet(errors_table)
        finally:
            decoded.unpersist()

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        query.awaitTermination()
