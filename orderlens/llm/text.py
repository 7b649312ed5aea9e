"""Column helpers shared by the text operators.

Words are separated by ASCII white space only (space, tab, line feed, vertical
tab, form feed, carriage return), so a no-break space stays inside its word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = "[\\x20\\x09-\\x0D]+"
#: With this setting Spark deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Neighbouring rows whose copies are kept in one array: 2 to this power.
ARRAY_BITS = 12


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The words of a text in order; no words for NULL or a text of separators."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` over a value that is computed once per row.

    A plain reference inside a lambda would be computed again for each element
    of the array that the lambda runs over.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile leave no shuffle files behind.

    Their results are stored, so nothing reads those files again; kept until the
    next garbage collection they would fill the disks of a long job.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def settled(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there."""
    checkpoint_dir(df.sparkSession)
    with _shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint()  # a new query, planned with the setting


def written(df: DataFrame) -> DataFrame:
    """The rows as a Parquet table in the shared checkpoint folder.

    Spark knows the size of such a table, so a later join broadcasts it only
    when it is below the session's broadcast threshold.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/orderlens-tables/{uuid.uuid4().hex}"
    with _shuffles_dropped(df.sparkSession):
        df.select("*").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """The rows with `_row`, a number of their own, stored so that it stays."""
    return written(df.withColumn("_row", F.monotonically_increasing_id()))


def _spread(found: Column) -> Column:
    """`copies` of each place from 0 to the last one, given structs of place and copies; places not given have 0."""
    def step(items: Column) -> Column:
        return F.flatten(F.transform(items, lambda x, i: F.concat(
            F.array_repeat(F.lit(0), x["place"] - F.coalesce(F.get(items, i - 1)["place"], F.lit(-1)) - 1), F.array(x["copies"]))))

    return let(F.array_sort(found), step)


def with_copies(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """The `numbered` rows that `copies` (_row and _copies) lists with more than 0, with their `_copies`.

    Rows written together have consecutive numbers, so their copies fit into arrays
    that take less than a byte a row on disk. Spark can broadcast such a table for
    millions of rows; joined row by row, every text would go through a shuffle.
    """
    place = F.col("_row").bitwiseAND(F.lit((1 << ARRAY_BITS) - 1)).cast("int")
    found = F.collect_list(F.struct(place.alias("place"), F.col("_copies").cast("int").alias("copies")))
    arrays = written(copies.groupBy(F.shiftright("_row", ARRAY_BITS).alias("_array")).agg(_spread(found).alias("_of_array")))
    return (rows.withColumn("_array", F.shiftright("_row", ARRAY_BITS)).join(arrays, "_array")
            .withColumn("_copies", F.get("_of_array", place)).where("_copies > 0").drop("_array", "_of_array"))
