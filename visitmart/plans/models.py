"""Predictive jobs: conversion propensity of visits and a conversion
forecast per channel and region."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.channels import channel_label
from visitmart.functions.dates import month_key, month_range
from visitmart.functions.goals import tracked_list
from visitmart.operators.channels import as_rules
from visitmart.operators.regions import attach_region
from visitmart.functions.dates import parse_date
from visitmart.functions.urls import landing_path
from visitmart.sources.tables import Inputs

CATEGORICAL = ["sources", "Mrf", "Region_name", "traffic", "medium_kind", "page"]
NUMERIC = ["log_duration", "log_page_views", "hour", "weekday", "has_campaign", "has_source", "short_visit", "known_client"]


def visit_features(inputs: Inputs) -> DataFrame:
    """One row per visit id of a known site: features from the visit's own
    columns, channel and region (never its goals), and the label
    ``converted`` (a tracked goal reached in any of its records).

    A visit with several records or host rows is reduced with one
    aggregation to its smallest (Date, DateTime, ...) variant, so the choice
    is deterministic.
    """
    rules = as_rules(inputs.rules)
    v = inputs.visits.withColumn("sources", channel_label(rules)).withColumn(
        "_conv", F.size(tracked_list(F.col("GoalsID"))) > 0
    )
    v = attach_region(v, inputs.hosts)
    medium = F.lower(F.trim(F.coalesce(F.col("LastsignUTMMedium"), F.lit(""))))
    cols = F.struct(
        F.col("Date"),
        F.col("DateTime"),
        F.col("sources"),
        F.col("Mrf"),
        F.col("Region_name"),
        F.lower(F.trim(F.coalesce(F.col("LastsignTrafficSource"), F.lit("")))).alias("traffic"),
        F.when(medium.rlike("^(cpc|cpm|banner|betta|tgb)$"), "paid")
        .when(medium == "", "none")
        .otherwise("other")
        .alias("medium_kind"),
        F.col("PageViews"),
        F.col("VisitDuration"),
        (F.coalesce(F.col("LastsignUTMCampaign"), F.lit("")) != "").alias("has_campaign"),
        (F.coalesce(F.col("LastsignUTMSource"), F.lit("")) != "").alias("has_source"),
        F.regexp_extract(landing_path(F.col("StartURL")), r"^[^/]*", 0).alias("page"),
        (F.col("ClientID") != 0).alias("known_client"),
    )
    per_visit = v.groupBy("VisitID").agg(F.min(cols).alias("f"), F.max(F.col("_conv").cast("int")).alias("converted"))
    f = F.col("f")

    def category(name: str):
        # ML attribute names may not be empty; give '' a visible name.
        return F.when(f[name] == "", F.lit("(empty)")).otherwise(f[name]).alias(name)

    return per_visit.select(
        "VisitID",
        f["Date"].alias("Date"),
        *[category(c) for c in CATEGORICAL],
        F.log1p(f["VisitDuration"].cast("double")).alias("log_duration"),
        F.log1p(f["PageViews"].cast("double")).alias("log_page_views"),
        F.hour(f["DateTime"]).cast("double").alias("hour"),
        F.dayofweek(f["Date"]).cast("double").alias("weekday"),
        f["has_campaign"].cast("double").alias("has_campaign"),
        f["has_source"].cast("double").alias("has_source"),
        ((f["PageViews"] <= 1) & (f["VisitDuration"] < 15)).cast("double").alias("short_visit"),
        f["known_client"].cast("double").alias("known_client"),
        F.col("converted").cast("double").alias("converted"),
    )


def conversion_propensity(
    inputs: Inputs, train_end: dt.date | str = "2024-09-30", score_start: dt.date | str = "2024-10-01"
) -> DataFrame:
    """Fit a logistic regression on visits up to ``train_end`` and score
    every visit from ``score_start`` on with its conversion probability.

    Training and scoring are Spark ML stages: categorical features are
    indexed and one-hot encoded, numeric ones standardised, and the model is
    fitted by distributed L-BFGS over the training partitions.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    lo, hi = parse_date(train_end, "train_end"), parse_date(score_start, "score_start")
    # Every fitting stage reads the features again; materialise them once in
    # the shared checkpoint folder instead of recomputing the shuffle each time.
    feats = visit_features(inputs).checkpoint(eager=True)
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="_num")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True)
    assembler = VectorAssembler(inputCols=["_num_s"] + [f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="converted", maxIter=50, tol=1e-5, regParam=0.001)
    pipeline = Pipeline(stages=[indexer, encoder, numeric, scaler, assembler, lr])
    model = pipeline.fit(feats.where(F.col("Date") <= F.lit(lo)))
    scored = model.transform(feats.where(F.col("Date") >= F.lit(hi)))
    return scored.select("VisitID", vector_to_array("probability")[1].cast("double").alias("score"))


def conversion_forecast(mart: DataFrame, history_months: int | None = None) -> DataFrame:
    """Forecast next month's distinct converting visits per channel and
    region from the mart.

    Per (channel, region) series, over all months of the mart, or its last
    ``history_months``, (missing months count 0), a least-squares line is fitted from
    the five sums of ``x``, ``y``, ``xy`` and ``x^2`` in one aggregation; the
    forecast is the line at the next month, floored at 0, together with the
    series' mean for reference.
    """
    spark = mart.sparkSession
    schema = "sources STRING, Region_name STRING, month INT, forecast DOUBLE, trend DOUBLE, mean DOUBLE, history_months INT"
    # One pass over the mart: distinct converting visits per series and
    # month, zero for months with rows but no conversion. The result is
    # small and cached; the history window is read from it.
    per_month = (
        mart.groupBy("sources", "Region_name", month_key(F.col("Date")).alias("month"), "VisitID")
        .agg(F.max(F.when(F.col("GoalID") != 0, 1).otherwise(0)).alias("_c"))
        .groupBy("sources", "Region_name", "month")
        .agg(F.sum("_c").cast("double").alias("y"))
        .cache()
    )
    lo, hi = per_month.agg(F.min("month"), F.max("month")).first()
    if lo is None:
        return spark.createDataFrame([], schema)
    months = month_range(dt.date(lo // 100, lo % 100, 1), dt.date(hi // 100, hi % 100, 1))[-(history_months or 0) :]
    last = months[-1]
    nxt = last + 89 if last % 100 == 12 else last + 1
    conv = per_month.where(F.col("month").isin(months))
    index = {m: i for i, m in enumerate(months)}
    series = per_month.select("sources", "Region_name").distinct().select(
        "sources", "Region_name", F.explode(F.array(*[F.lit(m) for m in months])).alias("month")
    )
    x_of = F.element_at(F.create_map(*[v for m, i in index.items() for v in (F.lit(m), F.lit(float(i)))]), F.col("month"))
    full = series.join(conv, ["sources", "Region_name", "month"], "left").select(
        "sources", "Region_name", x_of.alias("x"), F.coalesce(F.col("y"), F.lit(0.0)).alias("y")
    )
    s = full.groupBy("sources", "Region_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    fit = s.select("sources", "Region_name", "n", "sy", slope.alias("trend"), intercept.alias("_a"))
    return fit.select(
        "sources",
        "Region_name",
        F.lit(nxt).cast("int").alias("month"),
        F.greatest(F.col("_a") + F.col("trend") * F.lit(float(len(months))), F.lit(0.0)).alias("forecast"),
        F.col("trend").cast("double"),
        (F.col("sy") / F.col("n")).cast("double").alias("mean"),
        F.col("n").cast("int").alias("history_months"),
    )
