"""Predict whether orders will be paid, using logistic regression on cart features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    try_divide,
)

from chalkhouse.functions.numbers import (
    clamp,
    logistic,
    clip_probability,
    coalesce_zero,
)
from chalkhouse.operators.unions import union_by_name
from chalkhouse.sources.feeds import CART, COURSE_PAY
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.scratch import materialize_with_metrics

FEATURES = ("log_price", "discount_share", "log_carts", "has_price")


def _build_order_features(source: RecordSource) -> DataFrame:
    """Build one row per order with its ``day``, ``FEATURES`` and ``is_paid`` label (true if paid on any day)."""
    order_events = union_by_name(
        source.records(CART).select("orderid", "dn", "dt", "sellmoney", "discount"),
        source.records(COURSE_PAY).selectExpr("orderid", "dn", "true AS is_payment"),
    )
    price = F.sum("sellmoney").cast("double")
    discount_share = try_divide(F.sum("discount").cast("double"), price)
    return (
        order_events.dropna(subset="orderid")
        .groupBy("orderid", "dn")
        .agg(
            F.min(col("dt").cast("int")).alias("day"),
            (count("is_payment") > 0).alias("is_paid"),
            log1p(greatest(price, lit(0.0))).alias("log_price"),
            clamp(coalesce_zero(discount_share), 0.0, 1.0).alias("discount_share"),
            log1p(count("dt")).alias("log_carts"),
            price.isNotNull().cast("double").alias("has_price"),
        )
        .dropna(subset="day")
    )


def _fit_payment_model(orders: DataFrame, num_orders: int) -> Column:
    """Fit the model on ``num_orders`` orders and return its probability as a column expression over ``FEATURES``."""
    training_df = orders.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("is_paid").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / num_orders).fit(training_df)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return logistic(sum(terms, lit(model.intercept)))


def predict_payment_probabilities(
    source: RecordSource, first_scored_day: str
) -> DataFrame:
    """Predict ``p_paid`` for every order on or after ``first_scored_day``, training on all earlier orders.

    Fall back to the smoothed base rate unless the training set contains both paid and unpaid orders.
    """
    is_training = col("day") < int(first_scored_day)
    orders, training_counts = materialize_with_metrics(
        _build_order_features(source),
        orders=count_if(is_training),
        paid=count_if(is_training & col("is_paid")),
    )
    if 0 < training_counts["paid"] < training_counts["orders"]:
        probability = _fit_payment_model(
            orders.filter(is_training), training_counts["orders"]
        )
    else:
        probability = lit(
            (training_counts["paid"] + 1) / (training_counts["orders"] + 2)
        )
    return orders.filter(~is_training).select(
        "orderid", "dn", clip_probability(probability).alias("p_paid")
    )
