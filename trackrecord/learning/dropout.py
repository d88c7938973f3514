"""Forecasting which models are about to go inactive."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import clip, finite_or_null
from trackrecord.functions.times import (
    HOUR,
    SECOND,
    Grid,
    timestamp_lit,
    to_micros,
    in_time_range,
)
from trackrecord.operators.cuts import Cuts
from trackrecord.operators.submissions import drop_null_key_submissions
from trackrecord.operators.timeline import with_lag_lead
from trackrecord.sources.scratch import materialize

# Forecasts are made every 12 hours, with a horizon of two periods and a lookback of up to eight.
CUTOFF_GRID = Grid(12 * HOUR)
_HORIZON_PERIODS = 2
_LOOKBACK_PERIODS = 8

# Cap on the change in delay, in seconds. Larger changes come from late-arriving outliers and add no signal.
_JITTER_LIMIT = 300.0
_RIDGE_PENALTY = 0.003


def model_dropout_forecast(
    submissions: DataFrame, test_from: datetime, test_through: datetime
) -> DataFrame:
    """Predict, at each test cutoff, the ``risk`` that a model active in the last day submits nothing in the next.

    Models tend to miss submissions and show erratic delays before going inactive. A logistic regression is trained
    on these features, using cutoffs whose outcome was known before ``test_from``. ``dropped`` is the observed label.
    """
    features = {
        "overdue": F.log(clip(F.try_divide("silence", "usual_gap"), 1.0, 8.0)),
        "skipping": F.log(clip(F.try_divide("recent_gap", "usual_gap"), 1.0, 3.0)),
        "unsteady": F.col("recent_unsteady"),
        "jitter": F.col("recent_jitter"),
        "worsening": clip(F.col("recent_jitter") - F.col("earlier_jitter"), 0.0, 3.0),
    }
    samples = (
        _build_labelled_features(submissions)
        .withColumns(features)
        .fillna(0.0, list(features))
    )
    samples = materialize(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            samples
        )
    )

    train_df = samples.filter(
        F.col("cut") + _HORIZON_PERIODS <= CUTOFF_GRID.slot(timestamp_lit(test_from))
    )
    test_df = samples.withColumn("cut_ts", CUTOFF_GRID.time("cut")).filter(
        in_time_range("cut_ts", test_from, test_through)
    )
    if train_df.select("dropped").distinct().count() == 2:
        labelled_df = train_df.withColumn("label", F.col("dropped").cast("double"))
        classifier = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5).fit(
            labelled_df
        )
        test_df = classifier.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # Training needs both classes. Fall back to a heuristic where risk grows the longer a model is overdue.
        test_df = test_df.withColumn("risk", 1 - F.exp(-F.col("overdue")))
    return test_df.select("model_id", "cut_ts", "dropped", "risk")


def _build_labelled_features(submissions: DataFrame) -> DataFrame:
    """Build lookback submission features and the ``dropped`` label per model and ``cut``. Durations are in seconds."""
    deduped = (
        drop_null_key_submissions(submissions)
        .groupBy("model_id", "ts")
        .agg(F.min(finite_or_null("delay")).alias("delay"))
    )
    lagged = with_lag_lead(
        deduped,
        ["model_id"],
        Cuts.sampled(submissions, ["model_id"]),
        previous=["ts", "delay"],
    )
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / to_micros(SECOND)
    jitter = F.log1p(
        clip(F.abs(F.col("delay") - F.col("prev_delay")), 0.0, _JITTER_LIMIT)
    )
    period_stats = lagged.groupBy("model_id", CUTOFF_GRID.slot("ts").alias("half")).agg(
        F.max("ts").alias("last_ts"),
        F.avg(F.log(gap)).alias("log_gap"),
        F.stddev_pop(F.log(gap)).alias("unsteady"),
        F.avg(jitter).alias("jitter"),
    )

    # Each 12-hour period contributes to the label for cutoffs where age <= 0, and to the features for later ones.
    exploded = period_stats.withColumn(
        "age",
        F.explode(F.sequence(F.lit(1 - _HORIZON_PERIODS), F.lit(_LOOKBACK_PERIODS))),
    )
    is_recent = f"age BETWEEN 1 AND {_HORIZON_PERIODS}"
    samples = exploded.groupBy(
        "model_id", (F.col("half") + F.col("age")).alias("cut")
    ).agg(
        F.expr("min(age) > 0 AS dropped"),
        F.expr(f"max(last_ts) FILTER (WHERE {is_recent}) AS last_ts"),
        F.expr("exp(min(log_gap) FILTER (WHERE age > 0)) AS usual_gap"),
        F.expr(f"exp(avg(log_gap) FILTER (WHERE {is_recent})) AS recent_gap"),
        F.expr(
            f"avg(if(unsteady > 1, 1, unsteady)) FILTER (WHERE {is_recent}) AS recent_unsteady"
        ),
        F.expr(f"avg(jitter) FILTER (WHERE {is_recent}) AS recent_jitter"),
        F.expr(
            f"avg(jitter) FILTER (WHERE age > {_HORIZON_PERIODS}) AS earlier_jitter"
        ),
    )
    idle_seconds = (
        F.unix_micros(CUTOFF_GRID.time("cut")) - F.unix_micros("last_ts")
    ) / to_micros(SECOND)
    return samples.filter(F.col("last_ts").isNotNull()).withColumn(
        "silence", idle_seconds
    )
