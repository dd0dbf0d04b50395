"""Evaluation of scored tables: predictions, confusion counts, F1, ROC, calibration.

A scored table has one row per scored report with the grouping columns (for
example ``model_name``), an integer ``label`` (0 Mild, 1 Moderate, 2 Severe)
and the three class probabilities ``p_mild``, ``p_moderate``, ``p_severe``.

Every metric reads the scored rows once with a hash aggregate that combines
map-side, and does the rest of its work on the small aggregated table.  No
metric collects rows to the driver or sorts all rows of one class in one task:
ROC points come from a two-phase running sum (score-range buckets, bucket
offsets joined back, then a window within each bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize

CLASSES = ["Mild", "Moderate", "Severe"]
PROB_COLS = ["p_mild", "p_moderate", "p_severe"]
ABSTAIN_THRESHOLDS = [0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
REVIEW_THRESHOLD = 0.60
MODEL_ORDER = ["logistic_regression", "random_forest", "xgboost"]
CALIBRATION_BINS = 10


def label_code(label: Column | str) -> Column:
    """Class name to code: Mild 0, Moderate 1, Severe 2, anything else NULL."""
    c = F.col(label) if isinstance(label, str) else label
    return (F.when(c == "Mild", F.lit(0)).when(c == "Moderate", F.lit(1))
            .when(c == "Severe", F.lit(2)))


def label_name(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.element_at(F.array(*[F.lit(x) for x in CLASSES]), c + 1)


def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """Class of the largest of three probabilities; the lower class wins ties."""
    return (F.when((p0 >= p1) & (p0 >= p2), F.lit(0))
            .when(p1 >= p2, F.lit(1)).otherwise(F.lit(2)))


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction`` and unrounded ``confidence`` from the probabilities."""
    p = [F.col(c) for c in PROB_COLS]
    return scored.withColumns({"prediction": argmax3(*p), "confidence": F.greatest(*p)})


def from_model_scores(model_scores: DataFrame) -> DataFrame:
    """Stored model scores as a scored table with an integer label."""
    return model_scores.withColumn("label", label_code("actual"))


def predict_with_confidence(scored: DataFrame, keys: list[str],
                            threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Predicted class and label, rounded probabilities and confidence, review flag.

    Rounding is half-to-even at 4 decimals; the review flag compares the
    unrounded largest probability with the threshold.
    """
    s = with_prediction(scored)
    return s.select(
        *keys,
        F.col("prediction").cast("int").alias("prediction_encoded"),
        label_name("prediction").alias("prediction_label"),
        F.bround("confidence", 4).alias("confidence"),
        *[F.bround(c, 4).alias(n) for c, n in
          zip(PROB_COLS, ["prob_mild", "prob_moderate", "prob_severe"])],
        (F.col("confidence") < F.lit(threshold)).alias("needs_review"),
    )


def confusion_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    """Rows per group, actual and predicted class (non-empty cells only)."""
    s = with_prediction(scored)
    return s.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def _groups(scored: DataFrame, by: list[str]) -> DataFrame:
    return scored.select(*by).distinct()


def confusion_matrix(scored: DataFrame, by: list[str]) -> DataFrame:
    """All nine (actual, predicted) cells per group, empty cells as 0."""
    counts = confusion_counts(scored, by)
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction"))
                      for a in range(3) for p in range(3)])
    grid = (counts.select(*by).distinct()
            .select(*by, F.explode(cells).alias("cell"))
            .select(*by, "cell.label", "cell.prediction"))
    out = grid.join(counts, [*by, "label", "prediction"], "left")
    return out.select(*by, label_name("label").alias("actual"),
                      label_name("prediction").alias("predicted"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_class_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """True positives, actual and predicted totals per group and class.

    Only classes that occur as actual or predicted appear.
    """
    parts = F.array(
        F.struct(F.col("label").alias("cls"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"),
                 F.col("n").alias("actual_n"), F.lit(0).cast("long").alias("pred_n")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("tp"),
                 F.lit(0).cast("long").alias("actual_n"), F.col("n").alias("pred_n")),
    )
    x = counts.select(*by, F.explode(parts).alias("x")).select(*by, "x.*")
    return (x.groupBy(*by, "cls")
            .agg(F.sum("tp").alias("tp"), F.sum("actual_n").alias("support"),
                 F.sum("pred_n").alias("predicted")))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def class_scores(counts: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per group and class (0/0 is 0)."""
    pc = per_class_counts(counts, by)
    p = _safe_div(F.col("tp").cast("double"), F.col("predicted"))
    r = _safe_div(F.col("tp").cast("double"), F.col("support"))
    return (pc.withColumns({"precision": p, "recall": r})
            .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall"))))


def classification_report(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision, recall, F1, support, plus accuracy, macro and weighted rows."""
    counts = confusion_counts(scored, by)
    cs = class_scores(counts, by)
    per_class = cs.select(*by, label_name("cls").alias("row_label"), "precision", "recall", "f1",
                          F.col("support").cast("long").alias("support"))
    totals = cs.groupBy(*by).agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = _safe_div(F.col("tp").cast("double"), F.col("n"))
    n = F.col("n").cast("long")
    summary = totals.select(*by, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row_label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("row_label"),
                 _safe_div(F.col("wp"), F.col("n")).alias("precision"),
                 _safe_div(F.col("wr"), F.col("n")).alias("recall"),
                 _safe_div(F.col("wf"), F.col("n")).alias("f1"), n.alias("support")),
    )).alias("x")).select(*by, "x.*")
    return per_class.unionByName(summary)


def _summary_from_counts(counts: DataFrame, by: list[str], rounded: bool = True) -> DataFrame:
    cs = class_scores(counts, by)
    rnd = (lambda c: F.bround(c, 4)) if rounded else (lambda c: c)

    def f1_of(k):
        return F.coalesce(F.max(F.when(F.col("cls") == k, F.col("f1"))), F.lit(0.0))

    agg = cs.groupBy(*by).agg(
        F.avg("f1").alias("f1_macro"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1_weighted"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        f1_of(0).alias("f1_mild"), f1_of(1).alias("f1_moderate"), f1_of(2).alias("f1_severe"),
    )
    names = ["f1_macro", "f1_weighted", "precision_macro", "recall_macro",
             "f1_mild", "f1_moderate", "f1_severe"]
    return agg.select(*by, *[rnd(F.col(c)).alias(c) for c in names])


def summary_metrics(scored: DataFrame, by: list[str], rounded: bool = True) -> DataFrame:
    """Macro and weighted F1, macro precision and recall, F1 per class."""
    return _summary_from_counts(confusion_counts(scored, by), by, rounded)


def macro_f1(scored: DataFrame, by: list[str]) -> DataFrame:
    """Unrounded macro F1 per group."""
    return summary_metrics(scored, by, rounded=False).select(*by, "f1_macro")


def one_vs_rest(scored: DataFrame, by: list[str]) -> DataFrame:
    """One row per scored row and class: the class's probability and 0/1 outcome."""
    per = F.array(*[F.struct(F.lit(k).alias("cls"), F.col(c).alias("score"))
                    for k, c in enumerate(PROB_COLS)])
    return (scored.select(*by, "label", F.explode(per).alias("x"))
            .select(*by, "x.cls", "x.score",
                    (F.col("label") == F.col("x.cls")).cast("long").alias("pos")))


def score_histogram(scored: DataFrame, by: list[str], resolution: float | None = None) -> DataFrame:
    """Positives and negatives per group, class and distinct score.

    With ``resolution`` scores are first cut to that width, which bounds the
    table at 1/resolution rows per group and class.
    """
    o = one_vs_rest(scored, by)
    if resolution:
        o = o.withColumn("score", F.floor(F.col("score") / resolution) * resolution)
    return (o.groupBy(*by, "cls", "score")
            .agg(F.sum("pos").alias("pos"), F.sum(1 - F.col("pos")).alias("neg")))


def running_totals_desc(hist: DataFrame, part: list[str]) -> DataFrame:
    """Add ``pos_above`` and ``neg_above``: totals over strictly higher scores.

    The histogram is dealt to tasks by range of score, so ranges hold about as
    many rows however the scores lie.  A window over the ranges' totals gives
    each range's offset, which is joined back; a second window runs only
    within a range, so no task ever holds a whole class.
    """
    h = materialize(hist.repartitionByRange(*part, F.desc("score")).withColumn("_b", F.spark_partition_id()))
    per_bucket = h.groupBy(*part, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    w = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*part, "_b",
                                F.coalesce(F.sum("_bp").over(w), F.lit(0)).alias("_op"),
                                F.coalesce(F.sum("_bn").over(w), F.lit(0)).alias("_on"))
    h = h.join(offsets, [*part, "_b"], "inner")
    wi = (Window.partitionBy(*part, "_b").orderBy(F.desc("score"))
          .rowsBetween(Window.unboundedPreceding, -1))
    return (h.withColumns({
        "pos_above": F.col("_op") + F.coalesce(F.sum("pos").over(wi), F.lit(0)),
        "neg_above": F.col("_on") + F.coalesce(F.sum("neg").over(wi), F.lit(0)),
    }).drop("_b", "_op", "_on"))


def _class_totals(hist: DataFrame, part: list[str]) -> DataFrame:
    return hist.groupBy(*part).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_curve(scored: DataFrame, by: list[str]) -> DataFrame:
    """One-vs-rest ROC points: one per distinct score, plus the (0, 0) start."""
    part = [*by, "cls"]
    hist = score_histogram(scored, by)
    run = running_totals_desc(hist, part)
    tot = _class_totals(hist, part)
    pts = run.join(tot, part)
    defined = (F.col("P") > 0) & (F.col("N") > 0)
    points = pts.select(
        *by, label_name("cls").alias("class_label"), F.col("score").alias("threshold"),
        F.when(defined, (F.col("neg_above") + F.col("neg")) / F.col("N")).alias("fpr"),
        F.when(defined, (F.col("pos_above") + F.col("pos")) / F.col("P")).alias("tpr"))
    start = tot.select(*by, label_name("cls").alias("class_label"),
                       F.lit(None).cast("double").alias("threshold"),
                       F.when(defined, F.lit(0.0)).alias("fpr"),
                       F.when(defined, F.lit(0.0)).alias("tpr"))
    return start.unionByName(points)


def _auc_from_hist(hist: DataFrame, by: list[str]) -> DataFrame:
    part = [*by, "cls"]
    run = running_totals_desc(hist, part)
    area = run.groupBy(*part).agg(
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("_u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    per = area.select(*part, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                    F.col("_u") / (F.col("P") * F.col("N"))).alias("auc"))

    def of(k):
        return F.max(F.when(F.col("cls") == k, F.col("auc")))

    wide = per.groupBy(*by).agg(of(0).alias("auc_mild"), of(1).alias("auc_moderate"),
                                of(2).alias("auc_severe"))
    return wide.withColumn("auc_macro", (F.col("auc_mild") + F.col("auc_moderate")
                                         + F.col("auc_severe")) / 3.0)


def roc_auc(scored: DataFrame, by: list[str]) -> DataFrame:
    """Area under each one-vs-rest ROC curve (ties count one half) and their mean."""
    return _auc_from_hist(score_histogram(scored, by), by)


def roc_auc_approx(scored: DataFrame, by: list[str], resolution: float = 1e-6) -> DataFrame:
    """Macro ROC area from scores cut to ``resolution``.

    The histogram has at most 1/resolution rows per group and class whatever
    the input size.  Only positive-negative pairs whose scores differ by less
    than the resolution can be counted as ties, so the error is at most half
    the share of such pairs.
    """
    return _auc_from_hist(score_histogram(scored, by, resolution), by).select(*by, "auc_macro")


def calibration_bin(p: Column, bins: int = CALIBRATION_BINS) -> Column:
    """Number of inner edges 1/bins, 2/bins, ... strictly below p (right-closed bins)."""
    return sum(((p > F.lit(k / bins)).cast("int") for k in range(1, bins)), F.lit(0))


def calibration_curve(scored: DataFrame, by: list[str], bins: int = CALIBRATION_BINS) -> DataFrame:
    """Per group, class and non-empty bin: rows, mean probability, share positive."""
    o = one_vs_rest(scored, by)
    return (o.groupBy(*by, "cls", calibration_bin(F.col("score"), bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_predicted"),
                 F.avg("pos").alias("fraction_positive"))
            .select(*by, label_name("cls").alias("class_label"), F.col("bin").cast("int"),
                    "n", "mean_predicted", "fraction_positive"))


def brier_score(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class, mean of (p - y)^2."""
    o = one_vs_rest(scored, by)
    return (o.groupBy(*by, "cls").agg(F.avg(F.pow(F.col("score") - F.col("pos"), 2)).alias("brier"))
            .select(*by, label_name("cls").alias("class_label"), "brier"))


def abstain_sweep(scored: DataFrame, by: list[str],
                  thresholds: list[float] = ABSTAIN_THRESHOLDS) -> DataFrame:
    """Coverage and macro F1 when rows below each confidence threshold are set aside.

    Each row is counted once at its level (how many thresholds its confidence
    reaches); the rows kept at threshold i are those at level i + 1 or more,
    so one aggregate of at most 9 x (levels) rows per group feeds every threshold.
    """
    s = with_prediction(scored)
    level = sum(((F.col("confidence") >= F.lit(t)).cast("int") for t in thresholds), F.lit(0))
    lv = (s.groupBy(*by, level.alias("level"), "label", "prediction")
          .agg(F.count(F.lit(1)).alias("n")))
    tarr = F.array(*[F.struct(F.lit(i + 1).alias("need"), F.lit(t).alias("threshold"))
                     for i, t in enumerate(thresholds)])
    kept = (lv.select("*", F.explode(tarr).alias("t"))
            .filter(F.col("level") >= F.col("t.need"))
            .groupBy(*by, F.col("t.threshold").alias("threshold"), "label", "prediction")
            .agg(F.sum("n").alias("n")))
    f1 = _summary_from_counts(kept, [*by, "threshold"], rounded=False).select(
        *by, "threshold", "f1_macro")
    totals = lv.groupBy(*by).agg(F.sum("n").alias("rows"))
    grid = totals.select(*by, "rows", F.explode(tarr).alias("t")).select(
        *by, "rows", F.col("t.threshold").alias("threshold"), F.col("t.need").alias("need"))
    npred = (lv.join(grid.select(*by, "threshold", "need"), by)
             .filter(F.col("level") >= F.col("need"))
             .groupBy(*by, "threshold").agg(F.sum("n").alias("n_predicted")))
    out = (grid.join(npred, [*by, "threshold"], "left").join(f1, [*by, "threshold"], "left")
           .withColumn("n_predicted", F.coalesce("n_predicted", F.lit(0)).cast("long")))
    return out.select(
        *by, F.col("threshold").cast("double"), "n_predicted",
        (F.col("rows") - F.col("n_predicted")).cast("long").alias("n_abstained"),
        F.bround(100.0 * F.col("n_predicted") / F.col("rows"), 1).alias("coverage_pct"),
        F.bround(F.coalesce("f1_macro", F.lit(0.0)), 4).alias("f1_macro"))


def review_rate(scored: DataFrame, by: list[str], threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Rows, rows flagged for review and the flagged percentage per group."""
    s = with_prediction(scored)
    return (s.groupBy(*by).agg(F.count(F.lit(1)).alias("total"),
                               F.count_if(F.col("confidence") < F.lit(threshold)).alias("flagged"))
            .withColumn("pct_flagged", 100.0 * F.col("flagged") / F.col("total")))


def model_rank(name: Column | str, order: list[str] = MODEL_ORDER) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))


def pick_best(metrics: DataFrame, score: str = "f1_macro", name: str = "model_name",
              order: list[str] = MODEL_ORDER) -> DataFrame:
    """The row with the highest score; ties go to the earlier model, then by name."""
    return metrics.orderBy(F.desc(score), model_rank(name, order), F.col(name)).limit(1)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over model_scores.
# ---------------------------------------------------------------------------

_PRED_SQL = """
WITH s AS (
  SELECT *, CASE actual WHEN 'Mild' THEN 0 WHEN 'Moderate' THEN 1 WHEN 'Severe' THEN 2 END AS label,
         CASE WHEN p_mild >= p_moderate AND p_mild >= p_severe THEN 0
              WHEN p_moderate >= p_severe THEN 1 ELSE 2 END AS pred,
         greatest(p_mild, p_moderate, p_severe) AS conf
  FROM model_scores)"""

_NAME = "(['Mild','Moderate','Severe'])[{}+1]"

PREDICT_WITH_CONFIDENCE_SQL = _PRED_SQL + f"""
SELECT score_id, model_name, report_id, CAST(pred AS INTEGER) AS prediction_encoded,
       {_NAME.format('pred')} AS prediction_label, round_even(conf, 4) AS confidence,
       round_even(p_mild, 4) AS prob_mild, round_even(p_moderate, 4) AS prob_moderate,
       round_even(p_severe, 4) AS prob_severe, conf < 0.6 AS needs_review
FROM s
"""

CONFUSION_MATRIX_SQL = _PRED_SQL + f"""
, g AS (SELECT DISTINCT model_name FROM s),
cells AS (SELECT model_name, a, p FROM g, range(3) t1(a), range(3) t2(p)),
c AS (SELECT model_name, label, pred, count(*) AS n FROM s GROUP BY ALL)
SELECT cells.model_name, {_NAME.format('cells.a')} AS actual, {_NAME.format('cells.p')} AS predicted,
       coalesce(c.n, 0) AS n
FROM cells LEFT JOIN c ON cells.model_name = c.model_name AND cells.a = c.label AND cells.p = c.pred
"""

_CLASS_SQL = _PRED_SQL + """
, cls AS (SELECT DISTINCT model_name, label AS k FROM s UNION SELECT DISTINCT model_name, pred FROM s),
pc AS (
  SELECT cls.model_name, cls.k,
         (SELECT count(*) FROM s WHERE s.model_name = cls.model_name AND s.label = cls.k AND s.pred = cls.k) AS tp,
         (SELECT count(*) FROM s WHERE s.model_name = cls.model_name AND s.label = cls.k) AS support,
         (SELECT count(*) FROM s WHERE s.model_name = cls.model_name AND s.pred = cls.k) AS predicted
  FROM cls),
sc AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM pc),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM sc)"""

CLASSIFICATION_REPORT_SQL = _CLASS_SQL + f"""
SELECT model_name, {_NAME.format('k')} AS row_label, precision, recall, f1, support FROM f
UNION ALL
SELECT model_name, 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support),
       sum(support) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
FROM f GROUP BY model_name
"""

SUMMARY_METRICS_SQL = _CLASS_SQL + """
SELECT model_name, round_even(avg(f1), 4) AS f1_macro,
       round_even(sum(f1 * support) / sum(support), 4) AS f1_weighted,
       round_even(avg(precision), 4) AS precision_macro, round_even(avg(recall), 4) AS recall_macro,
       round_even(coalesce(max(f1) FILTER (WHERE k = 0), 0), 4) AS f1_mild,
       round_even(coalesce(max(f1) FILTER (WHERE k = 1), 0), 4) AS f1_moderate,
       round_even(coalesce(max(f1) FILTER (WHERE k = 2), 0), 4) AS f1_severe
FROM f GROUP BY model_name
"""

_OVR_SQL = _PRED_SQL + """
, o AS (
  SELECT model_name, k, CASE k WHEN 0 THEN p_mild WHEN 1 THEN p_moderate ELSE p_severe END AS score,
         CASE WHEN label = k THEN 1 ELSE 0 END AS pos
  FROM s, range(3) t(k)),
tot AS (SELECT model_name, k, sum(pos) AS P, sum(1 - pos) AS N FROM o GROUP BY ALL),
h AS (SELECT model_name, k, score, sum(pos) AS pos, sum(1 - pos) AS neg FROM o GROUP BY ALL),
r AS (
  SELECT h.*, coalesce(sum(pos) OVER w, 0) AS pos_above, coalesce(sum(neg) OVER w, 0) AS neg_above
  FROM h WINDOW w AS (PARTITION BY model_name, k ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

ROC_CURVE_SQL = _OVR_SQL + f"""
SELECT r.model_name, {_NAME.format('r.k')} AS class_label, score AS threshold,
       CASE WHEN P > 0 AND N > 0 THEN (neg_above + neg) / N END AS fpr,
       CASE WHEN P > 0 AND N > 0 THEN (pos_above + pos) / P END AS tpr
FROM r JOIN tot ON r.model_name = tot.model_name AND r.k = tot.k
UNION ALL
SELECT model_name, {_NAME.format('k')}, NULL, CASE WHEN P > 0 AND N > 0 THEN 0.0 END,
       CASE WHEN P > 0 AND N > 0 THEN 0.0 END FROM tot
"""

ROC_AUC_SQL = _OVR_SQL + """
, a AS (
  SELECT model_name, k, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(neg * (pos_above + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM r GROUP BY ALL),
w AS (SELECT model_name, max(auc) FILTER (WHERE k = 0) AS auc_mild,
             max(auc) FILTER (WHERE k = 1) AS auc_moderate, max(auc) FILTER (WHERE k = 2) AS auc_severe
      FROM a GROUP BY model_name)
SELECT *, (auc_mild + auc_moderate + auc_severe) / 3.0 AS auc_macro FROM w
"""

CALIBRATION_CURVE_SQL = _OVR_SQL + f"""
SELECT model_name, {_NAME.format('k')} AS class_label, CAST(b AS INTEGER) AS bin, count(*) AS n,
       avg(score) AS mean_predicted, avg(pos) AS fraction_positive
FROM (SELECT *, (score > 0.1)::INT + (score > 0.2)::INT + (score > 0.3)::INT + (score > 0.4)::INT
               + (score > 0.5)::INT + (score > 0.6)::INT + (score > 0.7)::INT + (score > 0.8)::INT
               + (score > 0.9)::INT AS b FROM o)
GROUP BY model_name, k, b
"""

BRIER_SCORE_SQL = _OVR_SQL + f"""
SELECT model_name, {_NAME.format('k')} AS class_label, avg((score - pos) * (score - pos)) AS brier
FROM o GROUP BY model_name, k
"""

ABSTAIN_SWEEP_SQL = _PRED_SQL + """
, t AS (SELECT unnest([0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS threshold),
rows_ AS (SELECT model_name, count(*) AS n FROM s GROUP BY model_name),
kept AS (SELECT t.threshold, s.* FROM s, t WHERE s.conf >= t.threshold),
cls AS (SELECT DISTINCT model_name, threshold, label AS k FROM kept
        UNION SELECT DISTINCT model_name, threshold, pred FROM kept),
pc AS (
  SELECT cls.*,
    (SELECT count(*) FROM kept WHERE kept.model_name = cls.model_name AND kept.threshold = cls.threshold
       AND kept.label = cls.k AND kept.pred = cls.k) AS tp,
    (SELECT count(*) FROM kept WHERE kept.model_name = cls.model_name AND kept.threshold = cls.threshold
       AND kept.label = cls.k) AS support,
    (SELECT count(*) FROM kept WHERE kept.model_name = cls.model_name AND kept.threshold = cls.threshold
       AND kept.pred = cls.k) AS predicted
  FROM cls),
sc AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
                 CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM pc),
f AS (SELECT model_name, threshold, avg(CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END) AS f1 FROM sc GROUP BY ALL),
np AS (SELECT model_name, threshold, count(*) AS n_predicted FROM kept GROUP BY ALL)
SELECT rows_.model_name, CAST(t.threshold AS DOUBLE) AS threshold, coalesce(np.n_predicted, 0) AS n_predicted,
       rows_.n - coalesce(np.n_predicted, 0) AS n_abstained,
       round_even(100.0 * coalesce(np.n_predicted, 0) / rows_.n, 1) AS coverage_pct,
       round_even(coalesce(f.f1, 0.0), 4) AS f1_macro
FROM rows_ CROSS JOIN t
LEFT JOIN np ON np.model_name = rows_.model_name AND np.threshold = t.threshold
LEFT JOIN f ON f.model_name = rows_.model_name AND f.threshold = t.threshold
"""

REVIEW_RATE_SQL = _PRED_SQL + """
SELECT model_name, count(*) AS total, count(*) FILTER (WHERE conf < 0.6) AS flagged,
       100.0 * count(*) FILTER (WHERE conf < 0.6) / count(*) AS pct_flagged
FROM s GROUP BY model_name
"""

PICK_BEST_MODEL_SQL = f"""
WITH m AS ({SUMMARY_METRICS_SQL})
SELECT model_name, f1_macro FROM m
ORDER BY f1_macro DESC,
         CASE model_name WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2
                         WHEN 'xgboost' THEN 3 ELSE 4 END, model_name
LIMIT 1
"""

EVALUATE_MODEL_SQL = f"""
WITH best AS ({PICK_BEST_MODEL_SQL}), rep AS ({CLASSIFICATION_REPORT_SQL})
SELECT rep.* FROM rep WHERE model_name IN (SELECT model_name FROM best)
"""
