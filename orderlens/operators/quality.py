"""Data-quality checks on landed exports: repeats, key conflicts, bad cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.functions import amount_is_bad, collapse_spaces, timestamp_is_bad


def double_landed_rows(raw: DataFrame) -> DataFrame:
    """Sheet rows (file_id, source_row) landed more than once, with the copy count."""
    return (raw.groupBy("file_id", "source_row")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("order_number", ignorenulls=True).alias("order_number"))
            .where(F.col("copies") >= 2)
            .select("file_id", "source_row", "order_number", "copies"))


def repeated_order_lines(raw: DataFrame, columns: tuple[str, ...] = schema.TEXT_COLUMNS) -> DataFrame:
    """Sheet rows equal in every text column to an earlier row of the same file.

    Rows are compared by a SHA-256 of their columns, so that the shuffles carry
    a few bytes a row instead of all its text. Groups are found by an aggregate,
    which combines map-side, so a group with very many copies does not land in
    one task; their members are then found by a join. Copies of one sheet row
    make no group: they share its row number.
    """
    rows = raw.select("file_id", "source_row", "order_number", _digest(columns).alias("digest"))
    groups = (rows.groupBy("file_id", "digest")
              .agg(F.min("source_row").alias("first_source_row"), F.max("source_row").alias("_last"))
              .where(F.col("first_source_row") < F.col("_last")).drop("_last"))
    return (rows.join(groups, ["file_id", "digest"])
            .where(F.col("source_row") != F.col("first_source_row"))
            .select("file_id", "source_row", "first_source_row", "order_number").distinct())


def _digest(columns: tuple[str, ...]) -> Column:
    """SHA-256 of the columns' exact texts as a JSON list, which quotes every text and tells NULL from all of them."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))


def coercion_audit(raw: DataFrame) -> DataFrame:
    """Per (file, column): cells with non-blank text that cleaning turns into 0
    or NULL, with the smallest such raw text as an example.

    Cells are first unpivoted to narrow (file, column, text) records so the
    parse rule is one expression, whatever the number of audited columns.
    """
    amounts = [c for c in schema.AMOUNT_COLUMNS if c in raw.columns]
    dates = [c for c in schema.TIMESTAMP_COLUMNS if c in raw.columns]
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in amounts + dates])
    long = raw.select("file_id", F.inline(cells)).where(F.col("text").isNotNull())
    bad = F.when(F.col("column").isin(*dates), timestamp_is_bad("text")).otherwise(amount_is_bad("text"))
    return (long.where(bad).groupBy("file_id", "column")
            .agg(F.count(F.lit(1)).alias("bad_cells"), F.min("text").alias("example")))


def customer_key_conflicts(df: DataFrame) -> DataFrame:
    """Customer IDs carrying several names, and names shared by several IDs."""
    pairs = df.where(F.col("customer_id").isNotNull() & F.col("customer").isNotNull()) \
              .select("customer_id", "customer").distinct()
    id_names = (pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("distinct_count"))
                .where("distinct_count >= 2")
                .select(F.lit("id_names").alias("kind"), F.col("customer_id").alias("value"), "distinct_count"))
    name_ids = (pairs.groupBy("customer").agg(F.count(F.lit(1)).alias("distinct_count"))
                .where("distinct_count >= 2")
                .select(F.lit("name_ids").alias("kind"), F.col("customer").alias("value"), "distinct_count"))
    return id_names.unionByName(name_ids)


def vendor_name_variants(df: DataFrame) -> DataFrame:
    """Raw vendor texts that share a normal form (case and whitespace folded)."""
    per_raw = (df.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("normal_form", collapse_spaces("vendor")))
    variants = (per_raw.groupBy("normal_form").agg(F.count(F.lit(1)).alias("_texts"))
                .where("_texts >= 2").select("normal_form"))
    return per_raw.join(variants, "normal_form").select("vendor", "normal_form", "rows")
