"""Queries over the sales in ``trade_feed``. Lines that don't parse as sales are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import trades
from gleaner.operators.quantiles import approximate_quantiles
from gleaner.sources.tables import read_table
from gleaner.storage import materialize


def parsed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its timestamps, material, item and price."""
    return trades.parse_sales(read_table(spark, data_dir, "trade_feed")).drop("line")


def material_sale_count(
    spark: SparkSession, data_dir: str, material: str = "rune"
) -> DataFrame:
    """Count the sales of one material."""
    # This filter is pushed down to the scan and avoids tokenizing non-matching lines.
    feed_df = read_table(spark, data_dir, "trade_feed").filter(
        F.col("line").startswith(material)
    )
    sales_df = trades.parse_sales(feed_df).filter(F.col("material") == material)
    return trades.aggregate_sales(sales_df).select(F.col("n_sold").alias("n"))


def gold_for_item(spark: SparkSession, data_dir: str, item: str = "sword") -> DataFrame:
    """Sum the gold spent on one item type."""
    feed_df = read_table(spark, data_dir, "trade_feed").filter(
        F.col("line").contains(item)
    )
    return trades.aggregate_sales(
        trades.parse_sales(feed_df).filter(F.col("item") == item)
    ).select("gold")


def gold_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total gold spent and the sale count for each item type."""
    return trades.aggregate_sales(parsed_sales(spark, data_dir), "item")


def trade_totals_by_material_and_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by material and item, with subtotals for each and a grand total."""
    return trades.cube_sale_totals(parsed_sales(spark, data_dir))


def top_k_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the top three materials per sliding window from the stored history."""
    return trades.top_materials_per_window(
        trades.window_totals(parsed_sales(spark, data_dir))
    )


def material_lead_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and for how long each material ranks at the top."""
    return trades.summarize_top_materials(
        materialize(top_k_per_window(spark, data_dir))
    )


def window_size_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales per window across window sizes, to help choose a size."""
    return trades.summarize_window_sizes(parsed_sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price for each material and item."""
    return approximate_quantiles(
        parsed_sales(spark, data_dir), "price", "material", "item"
    )
