"""Training runs on the smallest tables: comparison, run log, promotion, reload and scoring."""

import pytest
from vigil.plans import modeling as MO

GRIDS = {"logistic_regression": {"C": [0.1, 1.0], "max_iter": [50]},
         "random_forest": {"n_estimators": [5], "max_depth": [3, 5]},
         "xgboost": {"n_estimators": [2, 3], "max_depth": [2]}}


def test_a_result_outlives_the_next_training(spark, small_dir):
    first = MO.context(spark, small_dir).train
    count = first.count()
    MO.context(spark, small_dir)
    assert first.count() == count > 0
