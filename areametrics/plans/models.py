"""Learned estimates: days to close a service request, from what is known when it is created.

The model is a Spark ML pipeline, trained and scored on the cluster: categorical fields are indexed
together and one-hot encoded, the creation time contributes hour of day, day of week and month, and a
linear regression predicts ``log1p(days)`` (the log keeps a few very slow requests from dominating
the fit).  Spark solves it directly for few features and iteratively for many.

Copies and versions of a request count once, and a hash of its key decides whether it is kept out of the
learning.  Errors are reported next to those of always predicting the median.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.functions.text import canonical_text
from areametrics.operators.lookups import broadcast_if_small
from areametrics.plans import requests
from areametrics.session import fresh_path
from areametrics.sources.tables import load_table

CATEGORICAL = ("complaint_type", "descriptor", "incident_zip", "agency")
FEATURES = (*CATEGORICAL, "hour", "weekday", "month")


def duration_features(typed: DataFrame) -> DataFrame:
    """Request key, model inputs as text, and ``job_time``; NULL inputs are a category of their own."""
    secs = F.unix_seconds("created_date")
    return typed.where(F.col("created_date").isNotNull()).select(
        "unique_key",
        *[F.coalesce(canonical_text(F.col(c).cast("string")), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.pmod(F.floor(secs / 3600), F.lit(24)).cast("string").alias("hour"),
        F.pmod(F.floor(secs / 86400) + 4, F.lit(7)).cast("string").alias("weekday"),
        F.month(F.date_from_unix_date(F.floor(secs / 86400).cast("int"))).cast("string").alias("month"),
        "job_time")


def closed_requests(cleaned: DataFrame) -> DataFrame:
    """Features of closed requests, one row per key, written once to the shared folder."""
    known = duration_features(cleaned.where(F.col("job_time").isNotNull()))
    fields = [c for c in known.columns if c != "unique_key"]
    once = known.groupBy("unique_key").agg(F.max(F.struct(*fields)).alias("r")).select("unique_key", "r.*")
    path = fresh_path(cleaned.sparkSession, "closed-requests")
    once.write.parquet(path)
    return cleaned.sparkSession.read.schema(once.schema).parquet(path)


def is_held_out(test_share: float = 0.2) -> Column:
    return F.pmod(F.xxhash64("unique_key"), F.lit(1000)) < round(1000 * test_share)


def train_duration_model(closed: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on the rows of :func:`closed_requests`."""
    indexed, encoded = [f"{c}_idx" for c in FEATURES], [f"{c}_vec" for c in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LinearRegression(labelCol="label", regParam=reg_param, elasticNetParam=0.0, solver="auto"),
    ]).fit(closed.withColumn("label", F.log1p("job_time")))


def predict_days(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_days``, never negative, to rows of :func:`duration_features`."""
    days = F.greatest(F.expm1(F.least("prediction", F.lit(20.0))), F.lit(0.0))
    return model.transform(features).withColumn("predicted_days", days)


def evaluate_duration_model(closed: DataFrame, test_share: float = 0.2, reg_param: float = 0.01) -> DataFrame:
    """Errors in days on the learned and the held-out requests, with a median baseline."""
    test = is_held_out(test_share)
    train = closed.where(~test)
    median = train.agg(F.percentile_approx("job_time", 0.5, 10_000)).scalar()
    error = F.col("predicted_days") - F.col("job_time")
    scored = predict_days(train_duration_model(train, reg_param), closed)
    return scored.groupBy(F.when(test, "test").otherwise("train").alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(error)).alias("mae_days"),
        F.sqrt(F.avg(error * error)).alias("rmse_days"),
        F.avg(F.abs(median - F.col("job_time"))).alias("baseline_mae_days"))


def open_requests(raw: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Current, typed requests of served zips that have no closing time."""
    served = broadcast_if_small(requests.served_zips(zip_areas))
    return requests.typed(requests.latest_state(raw)).where("closed_date is null and created_date is not null").join(
        served, F.col("incident_zip") == F.col("_served_zip"), "left_semi")


def predicted_closure(raw: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Days that each open request will take to close; 0 as long as no request has closed."""
    waiting = duration_features(open_requests(raw, zip_areas))
    closed = closed_requests(requests.clean(raw, zip_areas))
    if closed.isEmpty():
        return waiting.select("unique_key", F.lit(0.0).alias("predicted_days"))
    return predict_days(train_duration_model(closed), waiting).select("unique_key", "predicted_days")


def request_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out evaluation of the days-to-close model over the cleaned request table."""
    cleaned = requests.clean(load_table(spark, tables_dir, "service_requests"),
                             load_table(spark, tables_dir, "zip_areas"))
    return evaluate_duration_model(closed_requests(cleaned))


def requests_predicted_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected days to close of every open request; ``request_duration_model`` reports the error."""
    return predicted_closure(load_table(spark, tables_dir, "service_requests"), load_table(spark, tables_dir, "zip_areas"))
