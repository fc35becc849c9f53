"""Products across bestseller shelves and days: stays on a shelf and overlaps between shelves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.analytics import utc_date


def _best_rank():
    """Smallest rank above 0; listings without a rank do not count."""
    return F.min(F.when(F.col("rank") > 0, F.col("rank"))).alias("best_rank")


def shelf_stays(snapshots: DataFrame) -> DataFrame:
    """Unbroken stays of every product on every shelf.

    Only days on which the shelf was read count, so a day without snapshots does not end a
    stay. Snapshots are first reduced to one row per shelf, day and product; the windows
    then hold at most one row per day.
    """
    daily = (snapshots.groupBy("category_id", utc_date(F.col("captured_at")).alias("day"), "goods_no")
             .agg(_best_rank()))
    shelf = Window.partitionBy("category_id")
    days = (snapshots.select("category_id", utc_date(F.col("captured_at")).alias("day")).distinct()
            .withColumn("day_no", F.row_number().over(shelf.orderBy("day")))
            .withColumn("latest", F.max("day").over(shelf)))
    product = Window.partitionBy("category_id", "goods_no").orderBy("day")
    # Within a stay, the number of the day and that of the sighting grow together.
    stays = (daily.join(days, ["category_id", "day"])
             .withColumn("stay", F.col("day_no") - F.row_number().over(product)))
    return (stays.groupBy("category_id", "goods_no", "stay")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_days"), F.min("best_rank").alias("best_rank"),
                 (F.max("day") == F.max("latest")).alias("ongoing"))
            .drop("stay"))


def shelf_overlap(snapshots: DataFrame, catalog: DataFrame, page_items: DataFrame,
                  crawl_runs: DataFrame) -> DataFrame:
    """Products seen on at least two shelves on one UTC day, with their best rank on each.

    Sightings come from snapshots and from the listings of crawls, whether delivered as
    rows (``catalog``) or as pages (``page_items``); listings of unknown crawls are left out.
    """
    listed = catalog.select("crawl_id", "goods_no", "rank").unionByName(
        page_items.select("crawl_id", "goods_no", "rank"))
    runs = crawl_runs.select("crawl_id", "category_id", utc_date(F.col("started_at")).alias("crawl_day"))
    seen = snapshots.select("category_id", utc_date(F.col("captured_at")).alias("crawl_day"), "goods_no", "rank")
    seen = seen.unionByName(listed.join(runs, "crawl_id").select(*seen.columns))
    per_shelf = seen.where(F.col("goods_no").isNotNull()).groupBy("crawl_day", "goods_no", "category_id").agg(_best_rank())
    # A product has at most one row per shelf here.
    shelves = F.count(F.lit(1)).over(Window.partitionBy("crawl_day", "goods_no"))
    return (per_shelf.withColumn("n_shelves", shelves).where(F.col("n_shelves") > 1)
            .select("crawl_day", "goods_no", "category_id", "best_rank", "n_shelves"))
