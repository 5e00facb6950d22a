"""Job site clickstream transformations. Candidates act on vacancies, each with a job function."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.operators.layout import lookup_join
from gleaner.operators.ranking import number_rows
from gleaner.storage import materialize

# The three canonical action codes, which also serve as default weights, and the raw codes that
# map to them.
CLICK, START, FINISH = 2, 4, 6
ACTION_MAPPING = {1: CLICK, 3: START, 5: START}

PAIR_KEYS = ["candidate_number", "vacancy_number"]
PAIR_RATINGS_SCHEMA = (
    "candidate_number bigint, vacancy_number bigint, rating bigint, n_clicks bigint, "
    "last_clicked_at timestamp"
)


def recode_actions(
    clicks: DataFrame, mapping: Mapping[int, int] = ACTION_MAPPING
) -> DataFrame:
    """Map ``ecom_action`` to the canonical codes, leaving unknown codes and nulls unchanged."""
    return clicks.replace(dict(mapping), subset="ecom_action")


def union_click_sets(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Union the training and validation logs, setting ``click_set`` to "train" or "val"."""
    return train.withColumn("click_set", F.lit("train")).unionByName(
        validation.withColumn("click_set", F.lit("val"))
    )


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Keep and recode clicks that have a candidate, a vacancy and a positive action code."""
    return recode_actions(
        clicks.dropna(subset=PAIR_KEYS).filter(F.col("ecom_action") > 0)
    )


def count_actions(clicks: DataFrame, *group_cols: str) -> DataFrame:
    """Count clicks as ``n`` per ``group_cols`` and recoded action."""
    return (
        recode_actions(clicks)
        .groupBy(*group_cols, "ecom_action")
        .agg(F.count("*").alias("n"))
    )


def compute_action_weights(clicks: DataFrame) -> DataFrame:
    """Compute each action's ``weight``: finished applications divided by that action's count."""
    action_counts = count_actions(clicks).filter(
        F.col("ecom_action").isin(CLICK, START, FINISH)
    )
    n_finished = F.sum(F.when(F.col("ecom_action") == FINISH, F.col("n")).otherwise(0))
    return action_counts.withColumn(
        "weight", n_finished.over(Window.partitionBy()) / F.col("n")
    )


def compute_pair_ratings(
    clicks: DataFrame, weights: Mapping[int, float] | None = None
) -> DataFrame:
    """Sum the weights of valid clicks into a ``rating`` per candidate and vacancy.

    A click's weight is its recoded action code, or that action's entry in ``weights`` if provided.
    Actions missing from ``weights`` default to the minimum weight.
    """
    click_weight = F.lit(min(weights.values())) if weights else F.col("ecom_action")
    for action, weight in (weights or {}).items():
        click_weight = F.when(F.col("ecom_action") == action, weight).otherwise(
            click_weight
        )
    return (
        filter_valid_clicks(clicks)
        .groupBy(PAIR_KEYS)
        .agg(
            F.sum(click_weight).alias("rating"),
            F.count("*").alias("n_clicks"),
            F.max("clicked_at").alias("last_clicked_at"),
        )
    )


def add_pair_ratings(ratings: DataFrame) -> DataFrame:
    """Merge partial results from ``compute_pair_ratings`` into one row per pair."""
    return ratings.groupBy(PAIR_KEYS).agg(
        F.sum("rating").alias("rating"),
        F.sum("n_clicks").alias("n_clicks"),
        F.max("last_clicked_at").alias("last_clicked_at"),
    )


def fit_function_index(clicks: DataFrame) -> DataFrame:
    """Index job functions from 0 by descending click count, breaking ties by name."""
    counts = clicks.dropna(subset="function_name").groupBy("function_name").count()
    indexed = number_rows(
        counts, [F.desc("count"), "function_name"], "function_index", start=0
    )
    return indexed.select(
        "function_name",
        F.col("function_index").cast("int"),
        F.col("count").alias("n_clicks"),
    )


def apply_function_index(
    clicks: DataFrame, index: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``function_index``. Drop unmatched clicks, or raise ``ValueError`` if ``strict``."""
    if strict and (
        unmatched := clicks.join(index, "function_name", "left_anti").first()
    ):
        raise ValueError(
            f"The job function {unmatched.function_name!r} is not in the index"
        )
    return clicks.join(index.select("function_name", "function_index"), "function_name")


def compute_function_ratings(
    clicks: DataFrame, index: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum recoded action codes per ``group_cols``, candidate and indexed job function."""
    ratings = (
        recode_actions(clicks.dropna(subset=["candidate_number", "ecom_action"]))
        .groupBy(*group_cols, "candidate_number", "function_name")
        .agg(F.sum("ecom_action").alias("rating"))
    )
    return apply_function_index(ratings, index).select(
        *group_cols, "candidate_number", "function_index", "rating"
    )


def compute_funnel(clicks: DataFrame) -> DataFrame:
    """Count candidate-vacancy pairs at each stage of the application funnel, per job function."""

    def first_action_time(action: int) -> Column:
        return F.min(F.when(F.col("ecom_action") == action, F.col("clicked_at")))

    started_at = F.col("started")
    finished_at = F.col("finished")
    finished_without_start = finished_at.isNotNull() & (
        started_at.isNull() | (started_at > finished_at)
    )
    return (
        filter_valid_clicks(clicks)
        .filter(F.col("ecom_action").isin(CLICK, START, FINISH))
        .groupBy("function_name", *PAIR_KEYS)
        .agg(
            first_action_time(CLICK).alias("clicked"),
            first_action_time(START).alias("started"),
            first_action_time(FINISH).alias("finished"),
        )
        .groupBy("function_name")
        .agg(
            F.count("*").alias("n_journeys"),
            F.count("clicked").alias("n_clicked"),
            F.count(started_at).alias("n_started"),
            F.count(finished_at).alias("n_finished"),
            F.count_if(finished_without_start).alias("n_finished_unstarted"),
        )
    )


def classify_pair_novelty(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return ``n_clicks`` and a novelty ``status`` for each pair with valid validation clicks.

    The status indicates whether the pair, its candidate and its vacancy appear in training.
    """
    in_train = F.col("click_set") == "train"
    pairs = materialize(
        filter_valid_clicks(union_click_sets(train, validation))
        .groupBy(PAIR_KEYS)
        .agg(F.bool_or(in_train).alias("seen"), F.count_if(~in_train).alias("n_clicks"))
    )
    validation_pairs = pairs.filter("n_clicks > 0")
    for join_key, flag_col in zip(PAIR_KEYS, ("known_candidate", "known_vacancy")):
        train_keys = (
            pairs.filter("seen")
            .select(join_key, F.col("seen").alias(flag_col))
            .distinct()
        )
        validation_pairs = lookup_join(validation_pairs, train_keys, join_key, "left")
    status = (
        F.when(F.col("seen"), "seen_pair")
        .when(F.col("known_candidate") & F.col("known_vacancy"), "new_pair")
        .when(F.col("known_vacancy"), "new_candidate")
        .when(F.col("known_candidate"), "new_vacancy")
        .otherwise("both_new")
    )
    return validation_pairs.select(*PAIR_KEYS, "n_clicks", status.alias("status"))


def summarize_novelty(novelty: DataFrame) -> DataFrame:
    """Aggregate counts and click share for each status from ``classify_pair_novelty``."""
    status_counts = novelty.groupBy("status").agg(
        F.sum("n_clicks").alias("n_clicks"),
        F.count("*").alias("n_pairs"),
        F.count_distinct("candidate_number").alias("n_candidates"),
        F.count_distinct("vacancy_number").alias("n_vacancies"),
    )
    total_clicks = F.sum("n_clicks").over(Window.partitionBy())
    return status_counts.withColumn("click_share", F.col("n_clicks") / total_clicks)
