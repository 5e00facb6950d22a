"""Sales transformations for a game market's text feed, shared by batch and streaming jobs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.numbers import whole_number
from gleaner.operators.layout import evaluate_once
from gleaner.operators.ranking import find_longest_runs, top_k

# Zero-based token positions in a line such as "rune sword was sold for 1200".
MATERIAL_TOKEN, ITEM_TOKEN, PRICE_TOKEN = 0, 1, 5
TOP_K = 3


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned sliding windows of ``length`` seconds, starting every ``slide`` seconds."""

    length: int = 10
    slide: int = 5

    def over(self, time_col: str) -> Column:
        """Return the window grouping expression for a timestamp column."""
        return F.window(time_col, f"{self.length} seconds", f"{self.slide} seconds")


def with_sale_fields(feed: DataFrame) -> DataFrame:
    """Parse ``line`` into ``material``, ``item`` and ``price``, which is null for non-sales.

    A valid price is an optionally signed 32-bit integer. It is cast to bigint to prevent
    overflow when summed.
    """
    tokenized = evaluate_once(feed, tokens=F.split("line", r"\s+", PRICE_TOKEN + 2))
    return evaluate_once(
        tokenized,
        material=F.get("tokens", MATERIAL_TOKEN),
        item=F.get("tokens", ITEM_TOKEN),
        price=whole_number(F.get("tokens", PRICE_TOKEN)).cast("bigint"),
    ).drop("tokens")


def parse_sales(feed: DataFrame) -> DataFrame:
    """Parse the feed into sales, dropping lines without a valid price."""
    return with_sale_fields(feed).filter(F.col("price").isNotNull())


def aggregate_sales(sales: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute total ``gold`` and ``n_sold`` per group. With no grouping, always return one row."""
    return sales.groupBy(*group_cols).agg(
        F.coalesce(F.sum("price"), F.lit(0)).alias("gold"), F.count("*").alias("n_sold")
    )


def merge_sale_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial aggregates produced by ``aggregate_sales``."""
    return totals.groupBy(*group_cols).agg(*_sum_columns("gold", "n_sold"))


def cube_sale_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by (material, item), material, item and overall, labelled by ``level``."""
    pair_totals = aggregate_sales(sales, "material", "item")
    level = F.lit(["pair", "material", "item"])[F.grouping_id().cast("int")]
    subtotals = pair_totals.groupingSets(
        [["material", "item"], ["material"], ["item"]], "material", "item"
    ).agg(level.alias("level"), *_sum_columns("gold", "n_sold"))
    # Compute the grand total separately, as a cube would omit it when there are no sales.
    grand_total = merge_sale_totals(pair_totals).withColumn("level", F.lit("all"))
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", "material", "item", "n_sold", "gold"
    )


def window_totals(
    sales: DataFrame,
    time_col: str = "received_at",
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Aggregate sales by window and ``material``. ``window_end`` is exclusive, in epoch seconds."""
    return aggregate_sales(sales, windows.over(time_col), "material").select(
        F.unix_seconds("window.end").alias("window_end"), "material", "gold", "n_sold"
    )


def top_materials_per_window(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` materials by gold in each window, breaking ties by name."""
    top_materials = top_k(totals, ["window_end"], [F.desc("gold"), "material"], k)
    return top_materials.select("window_end", "rank", "material", "gold")


def summarize_top_materials(
    top_materials: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Return each material's top-k count, first-place count and longest first-place streak."""
    first_ranked = top_materials.filter("rank = 1").withColumn(
        "step", F.expr(f"window_end div {windows.slide}")
    )
    streaks = find_longest_runs(first_ranked, "material", "step").toDF(
        "material", "n_first", "longest_lead"
    )
    return (
        top_materials.groupBy("material")
        .agg(F.count("*").alias("n_top3"))
        .join(streaks, "material", "left")
        .fillna(0)
    )


def summarize_window_sizes(
    sales: DataFrame, lengths: Sequence[int] = (5, 10, 30, 60)
) -> DataFrame:
    """Summarize sale counts over tumbling windows for each window length, in seconds."""

    def floor_to_multiple(seconds: Column, length: Column) -> Column:
        return seconds - F.pmod(seconds, length)

    pane_start = floor_to_multiple(
        F.unix_seconds("received_at"), F.lit(math.gcd(*lengths))
    )
    length = F.col("window_seconds")
    return (
        aggregate_sales(sales, pane_start.alias("pane"))
        .withColumn("window_seconds", F.explode(F.lit(list(lengths))))
        .groupBy(
            length, (floor_to_multiple(F.col("pane"), length) + length).alias("end")
        )
        .agg(*_sum_columns("n_sold"))
        .groupBy(length)
        .agg(
            F.count("*").alias("n_windows"),
            F.avg("n_sold").alias("mean_sales"),
            F.max("n_sold").alias("max_sales"),
            F.min(F.struct(-F.col("n_sold"), "end"))["end"].alias("busiest_end"),
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]
