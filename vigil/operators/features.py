"""Leakage-free feature preparation as a Spark ML Estimator / Model pair.

``ReportFeaturizer.fit`` reads only the rows it is given (the training rows)
and computes three medians.  The fitted
``ReportFeaturizerModel`` holds them as Params, so it is saved and loaded with
the rest of a ``PipelineModel``, and its ``transform`` is a single projection
with the medians inlined as literals: no join, no shuffle, and it applies to
test rows and new rows alike.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize

# Clipping bounds applied before medians are fitted and before imputation.
CLIP_BOUNDS = {"age": (0.0, 120.0), "weight_kg": (20.0, 300.0), "dosage_mg": (0.0, 10000.0)}
# Fixed category codes (not data-dependent, unlike StringIndexer).
GENDER_CODES = {"Male": 0, "Female": 1}
GENDER_OTHER = 2
ROUTE_CODES = {"Oral": 0, "Intravenous": 1, "Subcutaneous": 2, "Topical": 3}
ROUTE_OTHER = 4
SEVERITY_CODES = {"Mild": 0, "Moderate": 1, "Severe": 2}
# Right-closed age buckets (upper bounds) and the code for anything else.
AGE_GROUP_UPPER = [(0.0, 18.0), (18.0, 40.0), (40.0, 65.0), (65.0, 120.0)]
AGE_GROUP_OTHER = 4
ELDERLY_AGE = 65.0

FEATURES = ["age", "weight_kg", "dosage_mg", "num_concomitant_drugs", "symptom_count",
            "has_comorbidity", "has_prior_reaction", "gender_encoded", "route_encoded",
            "age_group", "high_dose_flag", "elderly_flag"]
TARGET = "severity_encoded"
MEDIAN_COLUMNS = ["age", "weight_kg", "dosage_mg"]


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def code_of(c: Column, codes: dict, other: int | None) -> Column:
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    found = F.try_element_at(m, c)
    return (F.coalesce(found, F.lit(other)) if other is not None else found).cast("int")


def age_group(age: Column) -> Column:
    out = F.lit(AGE_GROUP_OTHER)
    for i, (lo, hi) in reversed(list(enumerate(AGE_GROUP_UPPER))):
        out = F.when((age > lo) & (age <= hi), F.lit(i)).otherwise(out)
    return out.cast("int")


def clipped(df: DataFrame) -> DataFrame:
    """Categories filled and numeric columns clipped (the input to median fitting)."""
    return df.withColumns({
        "gender": F.coalesce(F.col("gender"), F.lit("Unknown")),
        "route": F.coalesce(F.col("route"), F.lit("Unknown")),
        **{c: clip(F.col(c).cast("double"), lo, hi) for c, (lo, hi) in CLIP_BOUNDS.items()},
    })


def value_ranks(df: DataFrame, columns: list[str], copies: str | None = None) -> DataFrame:
    """Every value of some columns: ``name, x``, its rows ``n``, the rank ``last`` of the last of them, ``total`` rows
    and ``values``, the number of different ones.

    A row counts as often as its ``copies`` say.  Counts are dealt to tasks by
    range, and the totals of the ranges give each one's first rank.
    """
    each = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in columns])
    rows = F.sum(copies) if copies else F.count("*")
    counts = materialize(df.select(F.explode(each).alias("value"), *([copies] if copies else []))
                         .select("value.*", *([copies] if copies else [])).filter("x is not null")
                         .groupBy("name", "x").agg(rows.alias("n"))
                         .repartitionByRange("name", "x").withColumn("part", F.spark_partition_id()))
    column = Window.partitionBy("name")
    parts = counts.groupBy("name", "part").agg(F.sum("n").alias("size"), F.count("*").alias("values")).select(
        "name", "part", F.sum("size").over(column).alias("total"), F.sum("values").over(column).alias("values"),
        (F.sum("size").over(column.orderBy("part")) - F.col("size")).alias("start"))
    last = F.col("start") + F.sum("n").over(Window.partitionBy("name", "part").orderBy("x"))
    return counts.join(parts, ["name", "part"]).withColumn("last", last)


def bin_bounds(df: DataFrame, columns: list[str], bins: int, copies: str | None = None) -> dict[str, list[float]]:
    """Upper bounds that cut each column into at most ``bins`` parts with about as many rows; the last part has none.

    A column with no more values than that has a part for each.
    """
    part = F.when(F.col("values") <= bins, F.col("x")).otherwise(F.ceil(F.col("last") * bins / F.col("total")).cast("double"))
    tops = value_ranks(df, columns, copies).groupBy("name", part.alias("part")).agg(F.max("x").alias("top")).collect()
    return {c: sorted(r["top"] for r in tops if r["name"] == c)[:-1] for c in columns}


def medians(df: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row with the medians of age, weight and dose; null without values.

    Exact medians average the two middle values of an even count.  For them
    rows are counted per value (:func:`value_ranks`), so no task holds a whole
    column.  ``approx`` uses a quantile sketch whose rank error is at
    most 1/accuracy of the row count.
    """
    if approx:
        return df.agg(*[F.percentile_approx(c, 0.5, accuracy).cast("double").alias(c) for c in MEDIAN_COLUMNS])
    ranked = value_ranks(df, MEDIAN_COLUMNS)

    def at(name: str, rank: Column) -> Column:
        return F.max(F.when((F.col("name") == name) & (rank <= F.col("last"))
                            & (rank > F.col("last") - F.col("n")), F.col("x")))

    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return ranked.agg(*[((at(c, lower) + at(c, upper)) / 2).alias(c) for c in MEDIAN_COLUMNS])


class _FeaturizerParams(Params):
    ageMedian = Param(Params._dummy(), "ageMedian", "training median of age",
                      typeConverter=TypeConverters.toFloat)
    weightMedian = Param(Params._dummy(), "weightMedian", "training median of weight_kg",
                         typeConverter=TypeConverters.toFloat)
    doseMedian = Param(Params._dummy(), "doseMedian", "training median of dosage_mg",
                       typeConverter=TypeConverters.toFloat)
    approxMedians = Param(Params._dummy(), "approxMedians", "fit medians with a sketch",
                          typeConverter=TypeConverters.toBoolean)
    fitted = Param(Params._dummy(), "fitted", "whether the statistics were fitted",
                   typeConverter=TypeConverters.toBoolean)


class ReportFeaturizer(Estimator, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation medians on the rows given to ``fit`` (training rows only)."""

    @keyword_only
    def __init__(self, approxMedians: bool = False):
        super().__init__()
        self._setDefault(approxMedians=False)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ReportFeaturizerModel":
        row = medians(clipped(dataset), self.getOrDefault("approxMedians")).first()
        model = ReportFeaturizerModel()
        model._set(fitted=True)
        for name, value in (("ageMedian", row["age"]), ("weightMedian", row["weight_kg"]),
                            ("doseMedian", row["dosage_mg"])):
            if value is not None:
                model._set(**{name: float(value)})
        return self._copyValues(model)


class ReportFeaturizerModel(Model, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies cleaning, imputation, derived flags and fixed codes in one projection."""

    def __init__(self):
        super().__init__()
        self._setDefault(fitted=False, approxMedians=False)

    def medians(self) -> dict[str, float | None]:
        def get(p):
            return self.getOrDefault(p) if self.isDefined(p) else None
        return {"age": get(self.ageMedian), "weight_kg": get(self.weightMedian),
                "dosage_mg": get(self.doseMedian)}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.getOrDefault("fitted"):
            raise ValueError("feature statistics are not fitted; fit on training rows first")
        med = self.medians()
        df = clipped(dataset)

        def fill(c):
            v = med[c]
            return F.coalesce(F.col(c), F.lit(v).cast("double")) if v is not None else F.col(c)

        df = df.withColumns({c: fill(c) for c in MEDIAN_COLUMNS})
        dose_t = med["dosage_mg"]
        high = ((F.col("dosage_mg") > F.lit(dose_t)) if dose_t is not None else F.lit(False))
        out = df.withColumns({
            "gender_encoded": code_of(F.col("gender"), GENDER_CODES, GENDER_OTHER),
            "route_encoded": code_of(F.col("route"), ROUTE_CODES, ROUTE_OTHER),
            "age_group": age_group(F.col("age")),
            "high_dose_flag": F.coalesce(high, F.lit(False)).cast("int"),
            "elderly_flag": F.coalesce(F.col("age") > ELDERLY_AGE, F.lit(False)).cast("int"),
        })
        if "severity" in out.columns:
            out = out.withColumn(TARGET, code_of(F.col("severity"), SEVERITY_CODES, None))
        return out


def feature_columns(df: DataFrame, names: list[str] = FEATURES) -> list[str]:
    """The listed features the table has, in the listed order."""
    return [c for c in names if c in df.columns]


def align_features(df: DataFrame, names: list[str]) -> DataFrame:
    """Add absent features as 0 so the columns match a model's feature list."""
    return df.withColumns({c: F.lit(0) for c in names if c not in df.columns})


def prepare_features(reports: DataFrame, train_filter: Column | None = None,
                     featurizer: ReportFeaturizerModel | None = None) -> tuple[DataFrame, ReportFeaturizerModel]:
    """Prepared feature table for every report, statistics fitted on training rows.

    ``reports`` carries a ``split`` column; with no fitted ``featurizer`` one is
    fitted on the rows where ``split = 'train'``.
    """
    if featurizer is None:
        cond = train_filter if train_filter is not None else (F.col("split") == "train")
        training = reports.filter(cond)
        if not training.take(1):
            raise ValueError("no training rows to fit the feature statistics on, and none were given")
        featurizer = ReportFeaturizer().fit(training)
    out = featurizer.transform(reports)
    keep = ["report_id", "split"] if "split" in out.columns else ["report_id"]
    cols = keep + FEATURES[:3] + ["num_concomitant_drugs", "symptom_count", "has_comorbidity",
                                  "has_prior_reaction", "gender_encoded", "route_encoded",
                                  "age_group", "high_dose_flag", "elderly_flag"]
    if TARGET in out.columns:
        cols.append(TARGET)
    return out.select(*[F.col(c) for c in cols]).withColumns({
        c: F.col(c).cast("int") for c in ["num_concomitant_drugs", "symptom_count",
                                          "has_comorbidity", "has_prior_reaction"]}), featurizer


def fit_medians(train: DataFrame, approx: bool = False) -> DataFrame:
    """One row of training medians (exact by default) of clipped age, weight, dose."""
    agg = medians(clipped(train), approx)
    out = agg.select(F.col("age").alias("age_median"), F.col("weight_kg").alias("weight_median"),
                     F.col("dosage_mg").alias("dose_median"))
    return out if approx else out.withColumn("dose_threshold", F.col("dose_median"))


def standardization_stats(train: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: position, mean, population std and scale (std, or 1 when 0)."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    wide = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                              F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std"))
                     for i, f in enumerate(features)])
    long = wide.select(F.explode(rows).alias("x")).select("x.*")
    return long.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def standardize(df: DataFrame, stats: list[tuple[str, float, float]]) -> DataFrame:
    """Replace each feature by (x - mean) / scale, with fitted literals."""
    return df.withColumns({f: (F.col(f).cast("double") - F.lit(m)) / F.lit(s) for f, m, s in stats})


def mutual_information(train: DataFrame, label: str = TARGET, features: list[str] = FEATURES,
                       binned: tuple[str, ...] = ("age", "weight_kg", "dosage_mg"),
                       bins: int = 10) -> DataFrame:
    """Mutual information (nats) of each feature with the label.

    Continuous features are cut into ``bins`` equal-width bins between their
    training minimum and maximum; the others use exact values.  One unpivot,
    one aggregate of (feature, value, label) counts, then small sums.
    """
    rng = train.agg(*[x for f in binned for x in (F.min(f).alias(f"lo_{f}"), F.max(f).alias(f"hi_{f}"))]).first()

    def value(f):
        c = F.col(f).cast("double")
        if f not in binned:
            return c
        lo, hi = rng[f"lo_{f}"], rng[f"hi_{f}"]
        if lo is None or hi is None or hi == lo:
            return F.when(c.isNotNull(), F.lit(0.0))
        b = F.floor((c - F.lit(lo)) / F.lit((hi - lo) / bins))
        return F.least(b, F.lit(bins - 1)).cast("double")

    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), value(f).alias("x")) for f in features])
    long = train.select(F.col(label).alias("y"), F.explode(pairs).alias("p")).select("p.feature", "p.x", "y")
    counts = long.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    by_f = Window.partitionBy("feature")
    by_fx = Window.partitionBy("feature", "x")
    by_fy = Window.partitionBy("feature", "y")
    # Windows over the grouped counts: a few hundred rows per feature at most.
    t = counts.select("feature", "n",
                      F.sum("n").over(by_f).alias("total"),
                      F.sum("n").over(by_fx).alias("nx"),
                      F.sum("n").over(by_fy).alias("ny"))
    term = (F.col("n") / F.col("total")) * F.log((F.col("n") * F.col("total"))
                                                 / (F.col("nx") * F.col("ny")))
    mi = t.groupBy("feature").agg(F.sum(term).alias("mi"))
    return mi.select("feature", F.greatest(F.col("mi"), F.lit(0.0)).alias("mi"))


def top_k_features(mi: DataFrame, k: int = 12, features: list[str] = FEATURES) -> DataFrame:
    """The k features with the highest mutual information; ties in feature order."""
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    w = Window.orderBy(F.desc("mi"), order)
    # ``mi`` has one row per feature (12), so the unpartitioned window is tiny.
    return (mi.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("feature", "rank", "mi"))
