"""Predict late-shipment risk and freight cost for orders.

Both models are linear over hashed features, so unseen and null values need no vocabulary. Orders
with identical features are aggregated into one weighted row before training, which makes the cost
of each optimizer iteration independent of the number of orders.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.models import DEFAULT_CUTOFF
from salesmart.sources.tables import Location, read_table, read_tables
from salesmart.storage.scratch import materialize, materialize_with_metrics

HASHED_FEATURES = 1 << 13
_TRAINING_PARAMS = {"weightCol": "weight", "regParam": 1e-3, "maxIter": 30, "tol": 1e-4}


def late_shipment_risk(
    spark: SparkSession, location: Location, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the late-shipment probability of each order placed on or after ``cutoff``.

    Fits a logistic regression on features known at order time: shipper, destination, month and
    days until the required date.
    """
    features = {
        "shipper": "string(ship_via)",
        "country": "ship_country",
        "season": "string(month(order_date))",
        "allowance": "log1p(greatest(datediff(required_date, order_date), 0))",
    }
    orders = read_table(spark, location, "order_headers").selectExpr(
        "order_id",
        "order_date",
        "required_date",
        "shipped_date > required_date AS was_late",
        *[f"{sql} AS {name}" for name, sql in features.items()],
    )
    train_df, label_stats = materialize_with_metrics(
        orders.where((F.col("order_date") < cutoff) & F.col("was_late").isNotNull())
        .groupBy(*features, F.col("was_late").cast("double").alias("label"))
        .agg(F.count("*").alias("weight")),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    scoring_df = orders.where(F.col("order_date") >= cutoff)
    if label_stats["lowest"] == label_stats["highest"]:
        probability = F.lit(label_stats["lowest"] or 0.0)
    else:
        hasher = _hasher(list(features))
        model = LogisticRegression(**_TRAINING_PARAMS).fit(hasher.transform(train_df))
        scoring_df = hasher.transform(scoring_df)
        probability = 1 / (1 + F.exp(-_linear_score(model)))
    # An order without a required date cannot be late.
    probability = F.when(F.isnull("required_date"), 0.0).otherwise(probability)
    return scoring_df.select(
        "order_id", "was_late", probability.alias("late_probability")
    )


def freight_estimate(
    spark: SparkSession, location: Location, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate freight for orders with a null date, null freight or a date on or after ``cutoff``.

    Shipper and destination have multiplicative effects, so the regression is on log freight.
    Order size is also bucketed to capture the nonlinear effect of a base charge on small orders.
    """
    headers, lines = read_tables(spark, location, "order_headers", "order_details")
    order_units = lines.groupBy("order_id").agg(
        F.sum(F.expr("abs(bigint(quantity))")).alias("units")
    )
    features = {
        "shipper": "string(ship_via)",
        "country": "ship_country",
        "size": "rint(16 * log1p(nvl(units, 0))) / 16",
        "size_band": "nvl(string(floor(2 * log1p(units))), 'no lines')",
    }
    is_train = (F.col("order_date") < cutoff) & F.col("freight").isNotNull()
    orders = materialize(
        headers.join(order_units, "order_id", "left").select(
            "order_id",
            "freight",
            F.coalesce(is_train, F.lit(False)).alias("learned"),
            *[F.expr(sql).alias(name) for name, sql in features.items()],
        )
    )
    train_df, label_stats = materialize_with_metrics(
        orders.where("learned")
        .groupBy(*features)
        .agg(
            F.expr("avg(log1p(greatest(freight, 0))) AS label"),
            F.count("*").alias("weight"),
        ),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    scoring_df = orders.where("NOT learned")
    if label_stats["lowest"] == label_stats["highest"]:
        log_freight = F.lit(label_stats["lowest"] or 0.0)
    else:
        hasher = _hasher(list(features))
        model = LinearRegression(solver="l-bfgs", **_TRAINING_PARAMS).fit(
            hasher.transform(train_df)
        )
        scoring_df = hasher.transform(scoring_df)
        log_freight = F.least(
            F.greatest(_linear_score(model), F.lit(0.0)), F.lit(label_stats["highest"])
        )
    return scoring_df.select(
        "order_id", "freight", F.expm1(log_freight).alias("estimated_freight")
    )


def _hasher(columns: Sequence[str]) -> FeatureHasher:
    return FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=columns, outputCol="features"
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's linear score for the sparse ``features`` vector as a column expression.

    ``transform`` would serialize the model along with its training summary. The summary references
    the session, which is not serializable once it has observed a query.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
