"""Predict which phone numbers are likely to send STOP next, based on historical opt-outs.

Uses logistic regression on a few features per phone: message recency and frequency, and the
historical opt-out rate of the keyword in its last message.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    md5,
    struct,
    substring,
    when,
)

from optledger.functions.text import upper_trim
from optledger.functions.times import hours_between, timestamp_literal
from optledger.operators.keyed import join_lookup
from optledger.sources.messages import MARKETING_SHORTCODE, is_stop, phone_messages
from optledger.storage.scratch import keep

# Hold out 25% of phones as the test set, selected by the first hex digit of their MD5 hash.
TEST_HASH_DIGITS = ("0", "1", "2", "3")

_RECENT_WINDOW = timedelta(days=30)
# Pseudo-count used to smooth each keyword's stop rate toward the base rate.
_SMOOTHING_WEIGHT = 20
_REG_PARAM = 0.001
_FEATURES = [
    "months_silent",
    "log_messages",
    "log_recent_messages",
    "last_was_marketing",
    "keyword_log_odds",
]


def build_phone_features(
    messages: DataFrame, active_since: datetime, cutoff: datetime
) -> DataFrame:
    """Build one feature row per phone texted between `active_since` and `cutoff` with no STOP before the cutoff.

    `label` is 1 if the phone sent STOP later. All other columns use only messages before the cutoff.
    """
    message_time = col("modifieddatetime")
    is_before_cutoff = message_time < timestamp_literal(cutoff)
    message = struct(
        message_time.alias("at"),
        upper_trim("sharedkeyword").alias("keyword"),
        col("shortcode").eqNullSafe(MARKETING_SHORTCODE).alias("marketing"),
    )
    is_test = substring(md5("phone"), 1, 1).isin(*TEST_HASH_DIGITS)
    return (
        phone_messages(messages)
        .groupBy("phone")
        .agg(
            F.min(when(is_stop(), message_time)).alias("first_stop"),
            F.max(when(is_before_cutoff, message)).alias("last"),
            count_if(is_before_cutoff).alias("messages"),
            count_if(
                is_before_cutoff
                & (message_time >= timestamp_literal(cutoff - _RECENT_WINDOW))
            ).alias("recent_messages"),
        )
        .filter(col("last.at") >= timestamp_literal(active_since))
        .filter(isnull("first_stop") | (col("first_stop") >= timestamp_literal(cutoff)))
        .select(
            "phone",
            when(is_test, "test").otherwise("train").alias("split"),
            isnotnull("first_stop").cast("int").alias("label"),
            col("last.keyword").alias("last_keyword"),
            (
                hours_between(col("last.at"), timestamp_literal(cutoff)) / (24 * 30)
            ).alias("months_silent"),
            log("messages").alias("log_messages"),
            log1p("recent_messages").alias("log_recent_messages"),
            col("last.marketing").cast("double").alias("last_was_marketing"),
        )
    )


def predict_stop_risks(
    messages: DataFrame, active_since: datetime, cutoff: datetime
) -> DataFrame:
    """Return each eligible phone's `split`, `label` and `risk`, a STOP probability fitted on training labels only."""
    features_df, _, train_stats = keep(
        build_phone_features(messages, active_since, cutoff),
        phones=count(_train_label()),
        stops=F.sum(_train_label()),
    )
    base_rate = ((train_stats["stops"] or 0) + 0.5) / (train_stats["phones"] + 1)
    if not 0 < (train_stats["stops"] or 0) < train_stats["phones"]:
        return features_df.select(
            "phone", "split", "label", lit(base_rate).alias("risk")
        )

    encoded_df = keep(_target_encode_keyword(features_df, base_rate)).rows
    return encoded_df.select(
        "phone",
        "split",
        "label",
        _fit_risk_expression(encoded_df.filter("split = 'train'")).alias("risk"),
    )


def _fit_risk_expression(train_df: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression, to avoid shipping the model to executors."""
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-5).fit(assembled_df)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _train_label() -> Column:
    return when(col("split") == "train", col("label"))


def _target_encode_keyword(features_df: DataFrame, base_rate: float) -> DataFrame:
    """Target-encode the last keyword as the leave-one-out log odds of a STOP in the training set.

    Keywords are free text with unbounded cardinality, so they are joined rather than enumerated.
    Excluding each phone's own label prevents target leakage.
    """
    keyword_stats_df = features_df.groupBy("last_keyword").agg(
        count(_train_label()).alias("phones"),
        coalesce(F.sum(_train_label()), lit(0)).alias("stops"),
    )
    other_phone_count = col("phones") - _train_label().isNotNull().cast("int")
    other_stop_count = col("stops") - coalesce(_train_label(), lit(0))
    rate = (other_stop_count + base_rate * _SMOOTHING_WEIGHT) / (
        other_phone_count + _SMOOTHING_WEIGHT
    )
    joined_df = join_lookup(
        features_df, keyword_stats_df, ["last_keyword"], nulls_equal=True
    )
    return joined_df.withColumn("keyword_log_odds", log(rate / (1 - rate))).drop(
        "last_keyword", "phones", "stops"
    )
