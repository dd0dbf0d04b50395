"""Class probabilities corrected to match what was observed, by isotonic regression."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = {"p_mild": "Mild", "p_moderate": "Moderate", "p_severe": "Severe"}


def calibrate(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores with corrected probabilities, and the functions that correct them.

    Takes ``model_name, actual, p_mild, p_moderate, p_severe`` and any other
    columns.  For each model and class, the corrected value is the
    non-decreasing function of the stored probability that is closest to the
    outcomes; a row's three values are then divided by their sum (each is a third
    if all are 0).  The functions are given by their corners ``model_name,
    class_name, probability, calibrated``, between which they are straight.

    Rows are first reduced to one per distinct probability, and Spark fits each
    part of the range on its own before it joins them.
    """
    spark, parts, corners = scores.sparkSession, [], []
    for name in [r[0] for r in scores.select("model_name").distinct().orderBy("model_name").collect()]:
        rows = scores.filter(F.col("model_name") == name)
        for column, label in CLASSES.items():
            points = rows.groupBy(F.col(column).alias("x")).agg(
                F.avg((F.col("actual") == label).cast("double")).alias("y"), F.count("*").cast("double").alias("w"))
            model = IsotonicRegression(featuresCol="x", labelCol="y", weightCol="w", predictionCol=f"c_{column}").fit(points)
            corners += [(name, label, float(x), float(y)) for x, y in zip(model.boundaries, model.predictions)]
            rows = model.setFeaturesCol(column).transform(rows)
        total = sum(F.col(f"c_{c}") for c in CLASSES)
        parts.append(rows.select(*[F.when(total > 0, F.col(f"c_{c}") / total).otherwise(1 / 3).alias(c) if c in CLASSES else F.col(c)
                                   for c in scores.columns]))
    table = spark.createDataFrame(corners, "model_name string, class_name string, probability double, calibrated double")
    return reduce(DataFrame.unionByName, parts, scores.limit(0)), table
