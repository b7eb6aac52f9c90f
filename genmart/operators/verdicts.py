"""Scoring net-negative values by how likely an analyst would call them data errors.

Analysts label reviewed negatives as legitimate (idle plants consume power) or as
data errors (sign flips, shifted decimals, keying slips). A logistic regression
learns from those labels with Spark ML, so fitting and scoring are distributed
over the executors. The features describe a value against its own series: its
magnitude, how far it lies from the series' typical level, how often the series is
negative at all, whether it breaks the anomaly threshold, and its type of
generation. The series profile is one grouped aggregate of the clean table; it
and the labelled rows are small and are materialised once, because fitting the
pipeline reads them several times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.operators.reviews import reviewed_months, unreviewed_negatives
from genmart.session import materialize
from genmart.sources.kept_tables import KeptTables
from genmart.spec import DEFAULT_SPEC, Spec

ERROR_VERDICT = "data_error"
LEGITIMATE_VERDICT = "legitimate_net_negative"

NUMERIC_FEATURES = ("log_magnitude", "log_level_ratio", "negative_share", "below_threshold", "calendar_month")


def series_profile(clean: DataFrame) -> DataFrame:
    """Per series: approximate median magnitude, share of negative months, region and source."""
    v = F.col("generation_mwh")
    return clean.groupBy("vector").agg(
        F.percentile_approx(F.abs(v), 0.5, 1000).alias("typical_mwh"),
        F.avg((v < 0).cast("double")).alias("negative_share"),
        F.first("region", ignorenulls=True).alias("series_region"),
        F.first("source", ignorenulls=True).alias("series_source"),
    )


def with_features(values: DataFrame, profile: DataFrame, value_col: str, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Add the model's feature columns to rows holding vector, date and a value."""
    v = F.col(value_col)
    typical = F.coalesce(F.col("typical_mwh"), F.lit(0.0))
    return (
        values.join(profile, "vector", "left")
        .withColumn("log_magnitude", F.log1p(F.abs(v)))
        .withColumn("log_level_ratio", F.log1p(F.abs(v)) - F.log1p(typical))
        .withColumn("negative_share", F.coalesce(F.col("negative_share"), F.lit(0.0)))
        .withColumn("below_threshold", (v < F.lit(spec.anomaly_threshold_mwh)).cast("double"))
        .withColumn("calendar_month", F.month("date").cast("double"))
        .withColumn("feature_source", F.coalesce(F.col("source"), F.col("series_source"), F.lit("unknown")))
    )


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """One row per reviewed series month with a decisive latest verdict: label 1 for a data error."""
    latest = (
        reviewed_months(reviews)
        .groupBy(F.col("VECTOR").alias("vector"), F.col("month").alias("date"))
        .agg(F.max_by(F.struct("verdict", "reviewed_value"), F.struct("reviewed_at", "review_id")).alias("r"))
        .select("vector", "date", "r.verdict", "r.reviewed_value")
    )
    return latest.where(F.col("verdict").isin(ERROR_VERDICT, LEGITIMATE_VERDICT)).select(
        "vector",
        "date",
        F.col("reviewed_value").alias("value_mwh"),
        F.lit(None).cast("string").alias("source"),
        (F.col("verdict") == ERROR_VERDICT).cast("double").alias("label"),
    )


def verdict_pipeline() -> Pipeline:
    """Type of generation one-hot encoded, numeric features, L2-regularised logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="feature_source", outputCol="source_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["source_index"], outputCols=["source_onehot"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "source_onehot"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=100),
        ]
    )


def fit_verdict_model(training: DataFrame) -> PipelineModel:
    """Fit the verdict model on featured, labelled rows."""
    return verdict_pipeline().fit(training)


def error_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with p_data_error, the model's probability that the value is a data error."""
    scored = model.transform(rows)
    return scored.withColumn("p_data_error", vector_to_array("probability")[1])


def score_unreviewed(clean: DataFrame, reviews: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """The unreviewed net-negative queue, each value scored by its likelihood of being a data error.

    The clean rows are stored once, since both the profile and the queue read them.
    """
    clean = KeptTables(clean.sparkSession).keep(clean)
    profile = materialize(series_profile(clean))
    training = materialize(with_features(labelled_reviews(reviews), profile, "value_mwh", spec))
    queue = with_features(unreviewed_negatives(clean, reviews), profile, "generation_mwh", spec)
    model = fit_verdict_model(training)
    return error_probability(model, queue).select(
        "vector", "date", "region", "source", "generation_mwh", "p_data_error"
    )
