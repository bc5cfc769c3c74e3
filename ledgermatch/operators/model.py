"""A failure-risk model: the chance that a payment fails, from its context.

Trained with Spark ML's logistic regression on one-hot app, bank, category,
city and device, log-scaled amount, and hour and weekday of initiation.  Rows
logged SUCCESS are negatives and FAILED positives; other statuses are unlabelled.
The fit is distributed (L-BFGS over partitions), and scoring is a plain
projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import conform, ntz_literal, weekday_number

CATEGORICAL = ["upi_app", "bank", "category", "city", "device_type"]


def _features(tx: DataFrame) -> DataFrame:
    out = tx
    for c in CATEGORICAL:
        out = out.withColumn(f"_{c}", F.coalesce(F.col(c), F.lit("(none)")))
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    return (out.withColumn("_log_amount", F.signum(amount) * F.log1p(F.abs(amount)))
            .withColumn("_amount_missing", F.col("amount").isNull().cast("double"))
            .withColumn("_hour", F.coalesce(F.hour("created_at"), F.lit(0)).cast("string"))
            .withColumn("_dow", F.coalesce(weekday_number(F.col("created_at")), F.lit(0)).cast("string")))


def failure_risk_model(tx: DataFrame, split_at: dt.datetime, reg: float = 0.01) -> DataFrame:
    """Fit on labelled rows initiated before ``split_at``; return
    ``(transaction_id, created_at, failure_probability)`` for every row with a time
    on or after it."""
    split = ntz_literal(split_at)
    label = (F.when(F.col("status") == F.lit("FAILED"), F.lit(1.0))
             .when(F.col("status") == F.lit("SUCCESS"), F.lit(0.0)))
    data = _features(tx).withColumn("label", label)
    train = data.where(F.col("label").isNotNull() & (F.col("created_at") < split))
    score = data.where(F.col("created_at") >= split)

    cats = CATEGORICAL + ["hour", "dow"]
    # One indexer for all columns counts their values in a single pass.
    indexer = StringIndexer(inputCols=[f"_{c}" for c in cats], outputCols=[f"_{c}_ix" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"_{c}_ix" for c in cats], outputCols=[f"_{c}_oh" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_{c}_oh" for c in cats] + ["_log_amount", "_amount_missing"],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=50)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    scored = model.transform(score).withColumn("failure_probability",
                                               vector_to_array(F.col("probability"))[1])
    return conform(scored, "transaction_id string, created_at timestamp_ntz, failure_probability double")
