"""A churn model trained on past renewals and judged on later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwell.functions.dates import lit_date

#: Model inputs, each from the columns of ``churn_features``; counts are damped so that large customers don't rule.
INPUTS: dict[str, Column | str] = {
    "users": "ln(1 + active_users)",
    "user_trend": "ln((1 + active_users) / (1 + prior_active_users))",
    "calls": "ln(1 + tickets)",
    "escalated": "ln(1 + escalations)",
    "overdue": "ln(1 + overdue_invoices)",
    "tenure": "ln(1 + earlier_contracts)",
    "discount": "coalesce(double(discount_percent), 0) / 100",
}


def churn_prediction(features: DataFrame, trained_until: dt.date, regularization: float = 0.01) -> DataFrame:
    """``previous_contract_id, customer_id, renewal_date, part, churn_probability, churned`` of every renewal.

    ``part`` is ``train`` for renewals before ``trained_until``, ``test`` for later ones
    with a known outcome, ``open`` for those still to come.  The model sees
    ``train`` alone, so ``test`` shows how well it foretells.  Where all outcomes in
    ``train`` are alike, that outcome is foretold for all.
    """
    known = F.col("churned").isNotNull()
    part = F.when(~known, "open").when(F.col("renewal_date") < lit_date(trained_until), "train").otherwise("test")
    rows = features.withColumn("part", part).withColumns({name: F.expr(value).cast("double") for name, value in INPUTS.items()})
    train = rows.where("part = 'train'")
    least, most = train.agg(F.min("churned"), F.max("churned")).first()
    if least == most:
        probability = F.lit(least).cast("double")
        scored = rows
    else:
        assembler = VectorAssembler(inputCols=list(INPUTS), outputCol="inputs")
        model = LogisticRegression(featuresCol="inputs", labelCol="churned", regParam=regularization)
        scored = Pipeline(stages=[assembler, model]).fit(train).transform(rows)
        probability = vector_to_array("probability")[1]
    return scored.select(
        "previous_contract_id", "customer_id", "renewal_date", "part", probability.alias("churn_probability"), "churned"
    )
