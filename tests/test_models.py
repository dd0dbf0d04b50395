"""Model fitting, persistence, selection and search, checked by their laws."""

import pytest
from pyspark.sql import functions as F
from vigil.operators import features as FE
from vigil.plans import modeling as MO
from vigil.plans import preparation as P


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    df, featurizer = FE.prepare_features(P.split_reports(spark, small_dir))
    return df.cache(), featurizer


def test_elimination_drops_constant_features_first(spark, prepared):
    df, _ = prepared
    train = df.filter("split = 'train'")
    rows = MO.recursive_elimination(train, FE.FEATURES, keep=8)
    dropped = {f: r for f, _, kept, r in rows if not kept}
    # The placeholder columns are constant in reports built from the extracts.
    constants = ["num_concomitant_drugs", "symptom_count", "has_comorbidity", "has_prior_reaction"]
    assert sorted(dropped) == sorted(constants)
    assert [f for f, _, kept, _ in rows if kept] == [f for f in FE.FEATURES if f not in constants]


@pytest.fixture(scope="module")
def ctx(spark, small_dir):
    return MO.context(spark, small_dir)


def test_boosting_tuning_forces_min_child_weight(spark, ctx):
    grid = {"n_estimators": [4], "max_depth": [2], "learning_rate": [0.1], "min_child_weight": [1, 10],
            "gamma": [0], "subsample": [0.8]}
    params, best, scores = MO.tune(ctx, "xgboost", FE.FEATURES, grid)
    assert params["min_child_weight"] == 5
    means = scores.groupBy("candidate").agg(F.avg("test_score").alias("m")).collect()
    assert best == pytest.approx(max(r["m"] for r in means))


def test_cross_validation_laws(spark, ctx):
    rows = MO.cross_validate_models(ctx, FE.FEATURES, names=["logistic_regression"]).collect()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    scores = [r["f1_macro"] for r in rows]
    assert all(0 <= s <= 1 for s in scores)
    assert min(scores) <= rows[0]["cv_mean"] <= max(scores)


def test_training_rows_are_spread_over_tasks(ctx):
    assert ctx.train.rdd.getNumPartitions() > 1
