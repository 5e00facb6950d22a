"""Run each streaming job to completion over a stored table and return its final result.

When rerun with the same ``output``, a job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.registers import get_address_points, get_artwork_points
from gleaner.sources.archives import unpack_archives
from gleaner.sources.blocks import page_heads
from gleaner.sources.feeds import FILES_PER_BATCH
from gleaner.sources.tables import read_table, stream_table
from gleaner.storage import create_scratch_dir
from gleaner.streaming import clicks, crawl, geo, text, trades
from gleaner.streaming.runner import BACKFILL, TIMED_RUN_SECONDS, Schedule


def stream_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the trade feed into a typed sales table, quarantining invalid lines."""
    feed = stream_table(spark, data_dir, "trade_feed")
    sales, _ = trades.record_sales(feed, _resolve_output_dir(spark, output), BACKFILL)
    return sales.drop("sent_at")


def stream_quarantined_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the trade feed into a file sink and return the quarantined lines."""
    feed = stream_table(spark, data_dir, "trade_feed")
    _, quarantined = trades.record_sales(
        feed, _resolve_output_dir(spark, output), BACKFILL
    )
    return quarantined


def stream_sliding_sum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum gold per material over a ten-second window that slides by five seconds."""
    feed = stream_table(spark, data_dir, "trade_feed")
    return trades.track_window_totals(
        feed, _resolve_output_dir(spark, output), BACKFILL
    )


def stream_top_materials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top three materials by gold per sliding window, including open windows."""
    feed = stream_table(spark, data_dir, "trade_feed")
    return trades.track_leaders(feed, _resolve_output_dir(spark, output), BACKFILL)


def stream_closed_window_leaders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit the top three materials for each window once it closes."""
    feed = stream_table(spark, data_dir, "trade_feed", files_per_batch)
    return trades.closed_window_leaders(
        feed, _resolve_output_dir(spark, output), BACKFILL
    )


def stream_leaders_by_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    seconds: int = TIMED_RUN_SECONDS,
) -> DataFrame:
    """Log the top materials per micro-batch, repeating timed runs until the feed is consumed."""
    feed = stream_table(spark, data_dir, "trade_feed", files_per_batch)
    output = _resolve_output_dir(spark, output)
    while True:
        batch_log, finished = trades.log_leaders(
            feed, output, Schedule.timed(seconds, until_idle=True)
        )
        if finished:
            return batch_log


def stream_event_time_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep window totals by the time of sale, without replays and with late lines set aside."""
    feed = stream_table(spark, data_dir, "trade_feed")
    return trades.track_gold_by_time_of_sale(
        feed, _resolve_output_dir(spark, output), BACKFILL
    )


def stream_item_totals_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the running totals and latest price for each material and item."""
    feed = stream_table(spark, data_dir, "trade_feed")
    return trades.track_item_totals(feed, _resolve_output_dir(spark, output), BACKFILL)


def stream_bootstrap_ratio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update Bootstrap adoption ratios as archives arrive, so progress survives a crash."""
    frames = unpack_archives(
        stream_table(spark, data_dir, "warc_files"), keep=page_heads
    )
    countries = read_table(spark, data_dir, "country_tlds")
    return crawl.track_ratios(
        frames, countries, _resolve_output_dir(spark, output), BACKFILL
    )


def stream_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update word counts incrementally as text arrives."""
    lines = stream_table(spark, data_dir, "corpus_lines")
    return text.track_word_counts(lines, _resolve_output_dir(spark, output), BACKFILL)


def stream_artwork_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match incoming artworks to quarters and incrementally update the matches table."""
    artworks = get_artwork_points(stream_table(spark, data_dir, "street_artworks"))
    addresses = get_address_points(read_table(spark, data_dir, "city_addresses"))
    return geo.track_matches(
        artworks, addresses, _resolve_output_dir(spark, output), BACKFILL
    )


def stream_vacancy_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed ratings from the training clicks and update them as new clicks arrive."""
    click_stream = stream_table(spark, data_dir, "job_clicks_val")
    train_clicks = read_table(spark, data_dir, "job_clicks_train")
    return clicks.track_ratings(
        click_stream, train_clicks, _resolve_output_dir(spark, output), BACKFILL
    )


def _resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_dir(spark, "stream")
