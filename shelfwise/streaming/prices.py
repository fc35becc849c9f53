"""Price histories that stay right while readings arrive late and out of order.

Readings are stored by day. A batch reads back only the days it brings news of, and stores
for each of them and each product the runs of equal prices anew. Joining the runs of all
days gives the history; a late reading thus changes one day, however long the history is,
and no task ever sorts all readings of a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.streaming.jobs import run_until_caught_up, stream_table
from shelfwise.streaming.store import BatchStore

_READING = "day date, goods_no string, captured_at timestamp, entry_id long, sale_price long"
_RUN = "goods_no string, day date, first struct<captured_at: timestamp, entry_id: long>, sale_price long, n_seen long"


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Longest runs of consecutive rows with one price, in the order of ``first``."""
    order = Window.partitionBy(*keys).orderBy("first")
    changed = (~F.col("sale_price").eqNullSafe(F.lag("sale_price").over(order))).cast("long")
    return (rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
            .groupBy(*keys, "run").agg(F.min("first").alias("first"), F.first("sale_price").alias("sale_price"),
                                       F.sum("n_seen").alias("n_seen")))


def day_runs(readings: DataFrame) -> DataFrame:
    """Runs of equal prices within each day of each product."""
    rows = readings.select("goods_no", "day", F.struct("captured_at", "entry_id").alias("first"), "sale_price",
                           F.lit(1).cast("long").alias("n_seen"))
    return _runs(rows, ["goods_no", "day"]).drop("run")


def joined_periods(runs: DataFrame) -> DataFrame:
    """Periods of unchanged price of each product, from its runs of single days."""
    periods = _runs(runs, ["goods_no"]).withColumn("valid_from", F.col("first.captured_at"))
    following = F.lead("valid_from").over(Window.partitionBy("goods_no").orderBy("run"))
    return periods.select("goods_no", F.col("run").alias("period_no"), "sale_price", "valid_from",
                          following.alias("valid_to"), "n_seen")


class PriceHistory:
    """The stored history below ``root``; opening the same folder again goes on with it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.readings = BatchStore(spark, f"{self.root}/readings", _READING, bucket_by="day")
        self.runs = BatchStore(spark, f"{self.root}/runs", _RUN)

    def add(self, snapshots: DataFrame, batch_id: int) -> None:
        """Take in a batch of shelf readings; those without a price are left out."""
        self.readings.write(snapshots.where(F.col("sale_price").isNotNull())
                            .withColumn("day", F.to_date("captured_at")), batch_id)
        known = self.readings.read(before=batch_id + 1)
        news = known.where(F.col("batch") == batch_id).select("goods_no", "day").distinct()
        # At most as many small numbers as the store has buckets.
        buckets = [row[0] for row in news.select(self.readings.bucket_of(F.col("day"))).distinct().collect()]
        touched = self.readings.read(before=batch_id + 1, buckets=buckets).join(news, ["goods_no", "day"], "left_semi")
        self.runs.write(day_runs(touched), batch_id)

    def periods(self) -> DataFrame:
        """``goods_no``, ``period_no`` from 1, ``sale_price``, ``valid_from``, ``valid_to`` and ``n_seen``."""
        runs = self.runs.read()
        newest = runs.groupBy("goods_no", "day").agg(F.max("batch").alias("batch"))
        return joined_periods(runs.join(newest, ["goods_no", "day", "batch"], "left_semi"))


def price_history(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Bring the history in ``out_dir`` up to date with the shelf snapshots that have arrived.

    Readings of a product on all shelves are ordered by time, then ``entry_id``. A period is a
    longest run of one price; a price that comes back starts a new one.
    """
    history = PriceHistory(spark, f"{out_dir}/history")
    run_until_caught_up(stream_table(spark, folder, "shelf_snapshots", max_files), history.add, f"{out_dir}/checkpoint")
    return history.periods()
