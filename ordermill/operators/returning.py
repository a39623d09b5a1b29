"""Predict which customers will order again within six months.

The model is a logistic regression over how many orders a customer has placed, how long
ago the first and the last were, and how many fell into the last year.  It learns from
earlier dates: what was known of each customer then, and whether an order followed.
These numbers are rounded to steps, and customers with equal steps are counted together,
so the fit works on a table whose size does not grow with the customers and gives the same
weights every time.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_MONTHS = 6
FEATURES = ["orders", "orders_last_year", "days_since_first", "days_since_last"]


def customer_activity(lines: DataFrame, cutoffs: list[Column]) -> DataFrame:
    """For each customer and date of ``cutoffs`` with an order before it: ``orders_before``,
    the features, and whether the customer ``returned`` within the horizon."""
    dated, day = lines.where("customer_id is not null and order_date is not null"), F.col("order_date")
    # One row for each order and then for each customer, whatever the number of dates.
    of_order, of_customer = [F.min(day).alias("first")], [F.min("first").alias("first")]
    for i, cutoff in enumerate(cutoffs):
        known, end = day < cutoff, F.add_months(cutoff, HORIZON_MONTHS)
        of_order += [
            F.max(F.when(known, day)).alias(f"last{i}"), F.max(known & (day >= F.add_months(cutoff, -12))).alias(f"recent{i}"),
            F.max(~known & (day < end)).alias(f"returned{i}"),
        ]
        named = F.col("order_id").isNotNull()
        of_customer += [
            F.count_if(named & F.col(f"last{i}").isNotNull()).alias(f"orders{i}"), F.count_if(named & F.col(f"recent{i}")).alias(f"recent{i}"),
            F.max(f"last{i}").alias(f"last{i}"), F.max(f"returned{i}").alias(f"returned{i}"),
        ]
    customers = dated.groupBy("customer_id", "order_id").agg(*of_order).groupBy("customer_id").agg(*of_customer)
    at = [
        F.struct(
            cutoffs[i].alias("cutoff"), F.col(f"orders{i}").alias("orders_before"), F.col(f"recent{i}").alias("recent"),
            F.col(f"last{i}").alias("last"), F.col(f"returned{i}").alias("returned"),
        )
        for i in range(len(cutoffs))
    ]
    activity = customers.select("customer_id", "first", F.explode(F.array(*at)).alias("at")).select("customer_id", "first", "at.*")

    def steps(count: Column) -> Column:
        """Quarter steps of the logarithm."""
        return F.round(F.log2(count + 1) * 4) / 4

    return activity.where("last is not null").select(
        "customer_id", "cutoff", "orders_before", "returned",
        steps(F.col("orders_before")).alias("orders"), steps(F.col("recent")).alias("orders_last_year"),
        steps(F.datediff("cutoff", "first")).alias("days_since_first"),
        steps(F.datediff("cutoff", "last")).alias("days_since_last"),
    )


def fit_return_model(lines: DataFrame, cutoff: date, periods: int = 4) -> DataFrame:
    """Learn from the ``periods`` half-years before ``cutoff``; later lines are not used.
    Returns the weight of each feature, and the intercept under the name ''."""
    ends = [F.add_months(F.lit(cutoff), -HORIZON_MONTHS * i) for i in range(1, periods + 1)]
    past = customer_activity(lines.where(F.col("order_date") < F.lit(cutoff)), ends)
    cells = past.groupBy(*FEATURES, F.col("returned").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # One customer of each kind is taken for granted, so that there is always a fit.
    prior = lines.sparkSession.createDataFrame(
        [(*[0.0] * len(FEATURES), label, 1.0) for label in (0.0, 1.0)], cells.schema
    )
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(cells.unionByName(prior))
    in_order = rows.coalesce(1).sortWithinPartitions(*FEATURES, "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(in_order)
    weights = [("", float(model.intercept)), *zip(FEATURES, map(float, model.coefficients))]
    return lines.sparkSession.createDataFrame(weights, "feature string, weight double").coalesce(1)


def predict_returns(lines: DataFrame, model: DataFrame, cutoff: date) -> DataFrame:
    """Per customer with an order before ``cutoff``: orders_before, the probability of
    another within six months, and whether there was one."""
    weights = {r["feature"]: r["weight"] for r in model.collect()}
    score = sum((F.col(f) * weights[f] for f in FEATURES), F.lit(weights[""]))
    return customer_activity(lines, [F.lit(cutoff)]).select(
        "customer_id", "orders_before", (1 / (1 + F.exp(-score))).alias("return_probability"), "returned"
    )
