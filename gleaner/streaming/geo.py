"""Match a stream of newly registered artworks to city quarters."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.street_art import (
    MARGIN,
    merge_artwork_counts,
    count_artworks_from_skylines,
    build_quarter_skylines,
)
from gleaner.sources.merge_table import MergeTable
from gleaner.storage import materialize
from gleaner.streaming.runner import (
    UNTIL_EXHAUSTED,
    Schedule,
    computed_once,
    run_batches,
)

MAX_BROADCAST_ARTWORKS = 50_000


def matches_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of earliest year and running count per artwork name and quarter."""
    return MergeTable(
        spark,
        f"{output}/matches",
        "naam string, quarter string, jaar int, n_artworks bigint",
        lambda df: merge_artwork_counts(df, "naam"),
    )


def track_matches(
    artworks: DataFrame,
    addresses: DataFrame,
    output: str,
    schedule: Schedule = UNTIL_EXHAUSTED,
    margin: float = MARGIN,
) -> DataFrame:
    """Match a stream of cleaned, unique artworks against static cleaned addresses.

    The addresses are cleaned and reduced to skylines once. Small batches use a broadcast join.
    """
    matches = matches_table(artworks.sparkSession, output)
    skylines = materialize(build_quarter_skylines(addresses, margin))

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as new_artworks:
            should_broadcast = new_artworks.count() <= MAX_BROADCAST_ARTWORKS
            counts = count_artworks_from_skylines(
                new_artworks,
                skylines,
                "naam",
                margin=margin,
                broadcast=should_broadcast,
            )
            matches.merge(counts, batch_id)

    run_batches(artworks, match_batch, output, schedule)
    return matches.read()
