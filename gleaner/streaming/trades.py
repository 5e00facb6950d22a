"""Streaming jobs for the trade feed. Each writes under ``output`` and returns its final table.

A watermark would drop out-of-order records, and without one Spark's state would grow without
bound. The windowed jobs therefore store their totals in tables, which can be updated by
arbitrarily late data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.trades import (
    TOP_K,
    SlidingWindows,
    merge_sale_totals,
    parse_sales,
    top_materials_per_window,
    window_totals,
    with_sale_fields,
)
from gleaner.sources.buckets import append_batch, read_buckets
from gleaner.sources.merge_table import MergeTable, keep_latest_version
from gleaner.streaming.runner import (
    UNTIL_EXHAUSTED,
    Schedule,
    computed_once,
    merge_stateful,
    run_batches,
    run_stream,
)

MAX_CLOCK_GAP_SECONDS = 30
ID_BUCKET_SECONDS = 600

_NEVER = -(2**63)
_LEADERS_SCHEMA = "window_end bigint, rank int, material string, gold bigint"
_SALES_SCHEMA = (
    "line_id bigint, received_at timestamp, sent_at timestamp, "
    "material string, item string, price bigint"
)


def window_totals_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of gold and sale counts per window and material under ``output``."""
    return MergeTable(
        spark,
        f"{output}/window_totals",
        "window_end bigint, material string, gold bigint, n_sold bigint",
        lambda df: merge_sale_totals(df, "window_end", "material"),
    )


def leaders_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the ranking table that ``track_leaders`` maintains, versioned by ``batch``."""
    return MergeTable(
        spark,
        f"{output}/leaders",
        f"{_LEADERS_SCHEMA}, batch bigint",
        lambda df: keep_latest_version(df, ["window_end", "rank"], "batch"),
    )


def item_totals_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the ``track_item_totals`` table, versioned by the ever-increasing ``n_sold``."""
    return MergeTable(
        spark,
        f"{output}/item_totals",
        "material string, item string, n_sold bigint, gold bigint, "
        "last_price bigint, last_received_at timestamp",
        lambda df: keep_latest_version(df, ["material", "item"], "n_sold"),
    )


def out_of_range_sales_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of sales quarantined by ``track_gold_by_time_of_sale``."""
    return MergeTable(spark, f"{output}/untimely_sales", _SALES_SCHEMA)


def record_sales(
    feed: DataFrame, output: str, schedule: Schedule = UNTIL_EXHAUSTED
) -> tuple[DataFrame, DataFrame]:
    """Append all lines, partitioned by status, and return the sales and the quarantined lines.

    Both partitions share one file sink, so each batch is committed to them atomically.
    """
    status = F.when(F.col("price").isNull(), "quarantined").otherwise("sale")
    lines = with_sale_fields(feed).withColumn("status", status)
    path = f"{output}/lines"
    writer = (
        lines.writeStream.format("parquet").partitionBy("status").option("path", path)
    )
    run_stream(writer, output, schedule)
    stored_lines = feed.sparkSession.read.schema(lines.schema).parquet(path)
    return (
        stored_lines.filter("status = 'sale'").drop("status", "line"),
        stored_lines.filter("status = 'quarantined'").select(feed.columns),
    )


def track_window_totals(
    feed: DataFrame,
    output: str,
    schedule: Schedule = UNTIL_EXHAUSTED,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Aggregate gold and sale counts per material in sliding windows over ``received_at``."""
    totals = window_totals_table(feed.sparkSession, output)

    def merge_batch(sales: DataFrame, batch_id: int) -> None:
        totals.merge(window_totals(sales, windows=windows), batch_id)

    run_batches(_select_timed_prices(feed), merge_batch, output, schedule)
    return totals.read()


def track_leaders(
    feed: DataFrame,
    output: str,
    schedule: Schedule = UNTIL_EXHAUSTED,
    windows: SlidingWindows = SlidingWindows(),
    k: int = TOP_K,
    echo: bool = False,
) -> DataFrame:
    """Maintain the top ``k`` materials by gold in each sliding window over ``received_at``.

    Each batch reranks the windows it affects, so a window is published on its first sale and
    updated as more arrive. With ``echo``, every update is also printed.
    """
    leaders = leaders_table(feed.sparkSession, output)

    def publish(ranking: DataFrame, batch_id: int) -> None:
        leaders.merge(ranking, batch_id)
        for row in (
            ranking.orderBy("window_end", "rank").toLocalIterator() if echo else ()
        ):
            print(*row[:-1], sep="|")

    _rank_batches(feed, publish, output, schedule, windows, k)
    return leaders.read().drop("batch")


def log_leaders(
    feed: DataFrame,
    output: str,
    schedule: Schedule = Schedule.timed(),
    windows: SlidingWindows = SlidingWindows(),
    k: int = TOP_K,
) -> tuple[DataFrame, bool]:
    """Like ``track_leaders``, but run for a fixed time and log the rankings of every ``batch``.

    Returns the log and whether the input was exhausted. If it was not, call again to resume.
    """
    log = MergeTable(
        feed.sparkSession, f"{output}/leaders_log", f"{_LEADERS_SCHEMA}, batch bigint"
    )
    input_exhausted = _rank_batches(feed, log.merge, output, schedule, windows, k)
    return log.read(), input_exhausted


def closed_window_leaders(
    feed: DataFrame,
    output: str,
    schedule: Schedule = UNTIL_EXHAUSTED,
    windows: SlidingWindows = SlidingWindows(),
    k: int = TOP_K,
    delay_seconds: int = 0,
    flush: bool = True,
) -> DataFrame:
    """Publish each window's top materials once a sale ``delay_seconds`` past its end arrives.

    A window is republished only if a late sale changes it. With ``flush``, any windows still
    open are published when the input is exhausted.
    """
    spark = feed.sparkSession
    totals = window_totals_table(spark, output)
    leaders = leaders_table(spark, output)
    watermarks = MergeTable(spark, f"{output}/clock", "batch bigint, closed_to bigint")
    window_end = F.col("window_end")

    def get_watermark(batches: DataFrame) -> int:
        [latest] = batches.agg(F.max("closed_to")).first()
        return _NEVER if latest is None else latest

    def publish_closed_windows(sales: DataFrame, batch_id: int) -> None:
        with computed_once(window_totals(sales, windows=windows)) as increments:
            totals.merge(increments, batch_id)
            batch_watermark = F.max(window_end) - windows.length - delay_seconds
            watermarks.merge(
                increments.agg(
                    _batch_id_column(batch_id), batch_watermark.alias("closed_to")
                ),
                batch_id,
            )
            prev_watermark, watermark = (
                get_watermark(watermarks.read().filter(f"batch < {batch_id + i}"))
                for i in (0, 1)
            )
            late_updates = _filter_affected_windows(
                totals.read(), increments.filter(window_end <= prev_watermark)
            )
            closed_totals = (
                totals.read()
                .filter((window_end > prev_watermark) & (window_end <= watermark))
                .union(late_updates)
            )
            # Batches use even merge IDs, reserving the odd IDs for a flush after any batch.
            leaders.merge(
                top_materials_per_window(closed_totals, k).select(
                    "*", _batch_id_column(batch_id)
                ),
                2 * batch_id,
            )

    if (
        run_batches(
            _select_timed_prices(feed), publish_closed_windows, output, schedule
        )
        and flush
    ):
        last_batch_id, final_watermark = (
            watermarks.read().agg(F.max("batch"), F.max("closed_to")).first()
        )
        if final_watermark is not None:
            open_leaders = top_materials_per_window(
                totals.read().filter(window_end > final_watermark), k
            )
            leaders.merge(
                open_leaders.select("*", _batch_id_column(last_batch_id)),
                2 * last_batch_id + 1,
            )
    return leaders.read().drop("batch")


def track_gold_by_time_of_sale(
    feed: DataFrame,
    output: str,
    schedule: Schedule = UNTIL_EXHAUSTED,
    windows: SlidingWindows = SlidingWindows(),
    max_gap_seconds: int = MAX_CLOCK_GAP_SECONDS,
) -> DataFrame:
    """Keep window totals over ``sent_at``, counting each ``line_id`` once.

    A sale whose ``sent_at`` is missing or more than ``max_gap_seconds`` from its ``received_at``
    goes to ``untimely_sales_table`` instead. A replay is an exact copy, so it is recognised
    among the stored ids of its own few minutes, however late it comes, and no others are read.
    """
    spark = feed.sparkSession
    totals = window_totals_table(spark, output)
    out_of_range_sales = out_of_range_sales_table(spark, output)
    ids_path = f"{output}/seen_ids"
    bucket = F.floor(F.unix_seconds("received_at") / ID_BUCKET_SECONDS)
    gap_micros = F.abs(F.unix_micros("received_at") - F.unix_micros("sent_at"))
    is_in_range = F.coalesce(gap_micros <= max_gap_seconds * 1_000_000, F.lit(False))

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        with computed_once(
            sales.distinct().withColumn("bucket", bucket)
        ) as batch_sales:
            [buckets] = batch_sales.agg(F.collect_set("bucket")).first()
            append_batch(batch_sales.select("line_id", "bucket"), ids_path, batch_id)
            seen_ids = read_buckets(
                spark, ids_path, "line_id bigint, bucket bigint", buckets
            )
            # Deduplicate against earlier batches only, so a replayed batch yields the same rows.
            new_sales = batch_sales.join(
                seen_ids.filter(F.col("batch") < batch_id), "line_id", "left_anti"
            )
            totals.merge(
                window_totals(new_sales.filter(is_in_range), "sent_at", windows),
                batch_id,
            )
            out_of_range_sales.merge(
                new_sales.filter(~is_in_range).drop("bucket"), batch_id
            )

    run_batches(parse_sales(feed).drop("line"), process_batch, output, schedule)
    return totals.read()


def track_item_totals(
    feed: DataFrame, output: str, schedule: Schedule = UNTIL_EXHAUSTED
) -> DataFrame:
    """Maintain totals and the latest price per material and item using a stateful aggregation.

    The latest sale has the greatest ``received_at``, with ties broken by ``line_id``.
    """
    table = item_totals_table(feed.sparkSession, output)
    latest_sale = F.max(F.struct("received_at", "line_id", "price"))
    totals = (
        parse_sales(feed)
        .groupBy("material", "item")
        .agg(
            F.count("*").alias("n_sold"),
            F.sum("price").alias("gold"),
            latest_sale["price"].alias("last_price"),
            latest_sale["received_at"].alias("last_received_at"),
        )
    )
    run_batches(
        totals,
        lambda batch, batch_id: merge_stateful(table, batch, batch_id),
        output,
        schedule,
    )
    return table.read()


def _select_timed_prices(feed: DataFrame) -> DataFrame:
    """Parse sales and select the needed columns, as Spark can't prune through ``foreachBatch``."""
    return parse_sales(feed).select("received_at", "material", "price")


def _rank_batches(
    feed: DataFrame,
    publish: Callable[[DataFrame, int], object],
    output: str,
    schedule: Schedule,
    windows: SlidingWindows,
    k: int,
) -> bool:
    """Rank the windows affected by each batch and pass the ranking and batch ID to ``publish``."""
    totals = window_totals_table(feed.sparkSession, output)

    def rank_batch(sales: DataFrame, batch_id: int) -> None:
        with computed_once(window_totals(sales, windows=windows)) as increments:
            totals.merge(increments, batch_id)
            ranking = top_materials_per_window(
                _filter_affected_windows(totals.read(), increments), k
            )
            publish(ranking.select("*", _batch_id_column(batch_id)), batch_id)

    return run_batches(_select_timed_prices(feed), rank_batch, output, schedule)


def _filter_affected_windows(totals: DataFrame, increments: DataFrame) -> DataFrame:
    """Filter ``totals`` to the windows in ``increments``. Literal bounds enable data skipping."""
    min_end, max_end = increments.agg(F.min("window_end"), F.max("window_end")).first()
    totals_in_range = totals.filter(F.col("window_end").between(min_end, max_end))
    return totals_in_range.join(
        increments.select("window_end").distinct(), "window_end", "left_semi"
    )


def _batch_id_column(batch_id: int) -> Column:
    return F.lit(batch_id).cast("bigint").alias("batch")
