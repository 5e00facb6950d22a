"""Tests for the click ratings used by ALS, plus sample data with a hot item rated by every user."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from gleaner.operators.clicks import compute_pair_ratings
from tests.support import collect_sorted_rows

N_USERS, HOT = 300, 0
RNG = np.random.default_rng(0)
USER_FACTORS = RNG.normal(size=(N_USERS, 3))
CLICKS = [(user, HOT, 2) for user in range(N_USERS)]
CLICKS += (RNG.integers((0, 1, 1), (40, 9, 4), (300, 3)) * (1, 1, 2)).tolist()


def make_clicks_df(spark, clicks):
    schema = "candidate_number long, vacancy_number long, ecom_action int"
    return spark.createDataFrame(clicks, schema).withColumn(
        "clicked_at", F.current_timestamp()
    )


def make_user_factors_df(spark):
    return spark.createDataFrame(
        enumerate(USER_FACTORS.tolist()), "id long, factors array<double>"
    )


def test_unmapped_action_defaults_to_minimum_weight(spark):
    ratings = compute_pair_ratings(
        make_clicks_df(spark, [(0, 0, 9), (0, 1, 6)]), {2: 0.25, 4: 0.5, 6: 1.0}
    )
    assert collect_sorted_rows(ratings.select("rating")) == [(0.25,), (1.0,)]
