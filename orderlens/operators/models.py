"""Learned scores and a revenue forecast, trained with Spark ML.

The late-delivery and refund models are logistic regressions over features
every export row carries before the outcome is known: vendor, channel,
order and delivery type, promo use, hour and weekday of the order, basket
size and the amount columns. Categories are indexed (unseen ones get their
own bucket) and one-hot encoded; training is distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import has_text, stripped_lower
from orderlens.operators import orders as o

CATEGORIES = ("vendor_key", "channel_key", "order_type_key", "delivery_type_key", "weekday_key", "hour_key")
LATE_AMOUNTS = ("total_revenue", "delivery_fee", "smartlogistics_cost", "act_smartlogistics_cost",
                "vendor_delivery_fee", "service_charges", "discount", "tips")
REFUND_AMOUNTS = ("total_revenue", "margin", "delivery_fee", "discount", "tips", "penalty_amount")
#: The columns that features and outcomes are made of.
INPUTS = tuple(dict.fromkeys(("vendor", "channel", "order_type", "delivery_type", "created_at", "items", "promo", "delivery_status", "late_reason",
                              "late_remarks", "refund_amount", "refund_type", *LATE_AMOUNTS, *REFUND_AMOUNTS)))
#: The probability given to every row when there is nothing to learn from.
UNKNOWN = 0.5


def _category(df: DataFrame, name: str) -> Column:
    return F.coalesce(stripped_lower(name), F.lit("(none)")) if name in df.columns else F.lit("(none)")


def with_features(df: DataFrame) -> DataFrame:
    """Adds the model inputs; the outcome columns are never read here."""
    created = F.col("created_at")
    basket = (F.size(F.split(F.col("items"), ";")).cast("double") if "items" in df.columns else F.lit(0.0))
    return df.withColumns({
        "vendor_key": _category(df, "vendor"),
        "channel_key": _category(df, "channel"),
        "order_type_key": _category(df, "order_type"),
        "delivery_type_key": _category(df, "delivery_type"),
        "weekday_key": F.coalesce(F.dayofweek(created).cast("string"), F.lit("(none)")),
        "hour_key": F.coalesce(F.hour(created).cast("string"), F.lit("(none)")),
        "basket_items": F.when(F.col("items").isNull(), F.lit(0.0)).otherwise(basket)
        if "items" in df.columns else F.lit(0.0),
        "has_promo": (has_text("promo") if "promo" in df.columns else F.lit(False)).cast("double"),
    })


def _pipeline(label: str, amounts: tuple[str, ...]) -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORIES), outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_oh" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORIES] + ["basket_items", "has_promo"] + [f"log_{a}" for a in amounts],
        outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol=label, featuresCol="features", regParam=0.01, elasticNetParam=0.0,
                            maxIter=50, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def _with_amount_logs(df: DataFrame, amounts: tuple[str, ...]) -> DataFrame:
    return df.withColumns({f"log_{a}": F.signum(o.amount(df, a)) * F.log1p(F.abs(o.amount(df, a)))
                           for a in amounts})


def fit_late_model(train: DataFrame) -> PipelineModel:
    """Fit on clean rows; the label is the late flag, whose inputs
    (delivery status, late reason and remarks) are not features."""
    data = _with_amount_logs(with_features(train), LATE_AMOUNTS).withColumn(
        "label", o.late_flag(train).cast("double"))
    return _pipeline("label", LATE_AMOUNTS).fit(data)


def score_late(model: PipelineModel, rows: DataFrame) -> DataFrame:
    data = _with_amount_logs(with_features(rows), LATE_AMOUNTS)
    scored = model.transform(data)
    return scored.select("file_id", "source_row", vector_to_array("probability")[1].alias("p_late"))


def fit_refund_model(train: DataFrame) -> PipelineModel:
    """Fit on clean rows; the label is the refund flag, whose inputs (refund
    amount and type) are not features."""
    data = _with_amount_logs(with_features(train), REFUND_AMOUNTS).withColumn(
        "label", o.refund_flag(train).cast("double"))
    return _pipeline("label", REFUND_AMOUNTS).fit(data)


def score_refund(model: PipelineModel, rows: DataFrame) -> DataFrame:
    data = _with_amount_logs(with_features(rows), REFUND_AMOUNTS)
    return model.transform(data).select("file_id", "source_row",
                                        vector_to_array("probability")[1].alias("p_refund"))


def holdout_split(rows: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Whole export files are held out (file_id mod folds = 0) so that scoring
    mimics new files arriving; rows of one file never sit on both sides."""
    held = (F.col("file_id") % folds) == 0
    return rows.where(~held), rows.where(held)


def weekly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per week (Monday start) of created_at; rows without a date are left out."""
    rev = o.revenue(df)
    from orderlens.functions import money_sum
    return (df.withColumn("week_start", o.week_start(F.col("created_at")))
            .where(F.col("week_start").isNotNull())
            .groupBy("week_start").agg(money_sum(rev if rev is not None else F.lit(0.0)).alias("revenue")))


def weekly_revenue_forecast(df: DataFrame, horizon: int = 13) -> DataFrame:
    """Next `horizon` weeks of revenue from a least-squares trend over the
    weekly history, with an 80% band from the residual spread.

    The history is one row per week; the fit uses Spark's regression
    aggregates and the forecast weeks are generated from the last week.
    """
    weekly = weekly_revenue(df)
    first = weekly.agg(F.min("week_start").alias("first_week"))
    indexed = weekly.crossJoin(F.broadcast(first)).withColumn(
        "t", (F.datediff("week_start", "first_week") / 7).cast("double"))
    # Without any week there is nothing to project.
    fit = indexed.agg(
        F.regr_slope("revenue", "t").alias("slope"), F.regr_intercept("revenue", "t").alias("intercept"),
        F.max("week_start").alias("last_week"), F.min("week_start").alias("first_week"),
        F.count(F.lit(1)).alias("weeks"), F.avg("revenue").alias("mean_revenue")).where("weeks > 0")
    resid = indexed.crossJoin(F.broadcast(fit.select("slope", "intercept"))).agg(
        F.stddev_samp(F.col("revenue") - (F.coalesce("intercept", F.lit(0.0))
                                          + F.coalesce("slope", F.lit(0.0)) * F.col("t"))).alias("sigma"))
    steps = fit.crossJoin(resid).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t_next = F.datediff("last_week", "first_week") / 7 + F.col("step")
    point = F.coalesce(F.col("intercept") + F.col("slope") * t_next, F.col("mean_revenue"))
    band = 1.2816 * F.coalesce(F.col("sigma"), F.lit(0.0))
    return steps.select(
        F.col("step").cast("int").alias("week_ahead"),
        F.date_add("last_week", F.col("step") * 7).alias("week_start"),
        point.alias("forecast_revenue"),
        (point - band).alias("lower_80"), (point + band).alias("upper_80"))
