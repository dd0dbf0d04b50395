"""How far the values of two tables' common features are apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators import features as FE

COMPARED = ["gender_encoded", "route_encoded", "age_group", "num_concomitant_drugs", "symptom_count",
            "has_comorbidity", "has_prior_reaction"]


def coded_features(rows: DataFrame) -> DataFrame:
    """The compared features as whole numbers; a missing age has no age group."""
    age = FE.clip(F.col("age").cast("double"), *FE.CLIP_BOUNDS["age"])
    return rows.withColumns({
        "gender_encoded": FE.code_of(F.col("gender"), FE.GENDER_CODES, FE.GENDER_OTHER),
        "route_encoded": FE.code_of(F.col("route"), FE.ROUTE_CODES, FE.ROUTE_OTHER),
        "age_group": F.when(age.isNotNull(), FE.age_group(age)),
    }).select(*[F.col(c).cast("int").alias(c) for c in COMPARED])


def compare_values(left: DataFrame, right: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Shares of every value of every column on two sides, and the distance between the sides.

    The distance (total variation) is half the sum of the gaps between the
    shares: 0 for equal distributions, 1 for disjoint ones.  A side without values
    has no shares, and then there is no distance.  Both tables are counted before
    they meet, so only one row per column and value is joined.
    """
    a, b = names
    columns = left.columns

    def counted(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.unpivot([], columns, "feature", "value").filter("value is not null")
                .groupBy("feature", "value").agg(F.count("*").alias(own)).withColumn(other, F.lit(0).cast("long")))

    counts = counted(left, f"{a}_count", f"{b}_count").unionByName(counted(right, f"{b}_count", f"{a}_count"))
    counts = counts.groupBy("feature", "value").agg(*[F.sum(f"{n}_count").alias(f"{n}_count") for n in names])
    feature = Window.partitionBy("feature")
    for n in names:
        total = F.sum(f"{n}_count").over(feature)
        counts = counts.withColumn(f"{n}_share", F.when(total > 0, F.col(f"{n}_count") / total))
    gap = F.sum(F.abs(F.col(f"{a}_share") - F.col(f"{b}_share"))).over(feature)
    return counts.withColumn("difference", gap / 2)
