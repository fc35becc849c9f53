"""What the market looks like: real discounts, publishers' shares, contributors, correlations and popularity."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import clean as C
from shelfwise.operators.analytics import utc_date

HOUR = 3_600_000_000  # microseconds


def prices_before(sightings: DataFrame, moments: DataFrame, span: int) -> DataFrame:
    """How often and how cheaply a product was seen in the ``span`` microseconds before a moment.

    ``sightings`` has ``goods_no``, ``at`` and ``sale_price``, ``moments`` has ``goods_no`` and ``at``.
    Time is cut into stretches as long as the span, so the time before a moment is the end
    of one stretch and the beginning of the next. Both are running figures within a stretch:
    no task sorts a product's whole history, and no row looks at all rows before it.
    """
    seen = sightings.where(F.col("goods_no").isNotNull()).groupBy("goods_no", "at").agg(
        F.count("*").alias("n"), F.min("sale_price").alias("price"))
    asked = moments.select("goods_no", F.col("at").alias("asked")).where(F.col("goods_no").isNotNull()).distinct()
    ask = lambda at: asked.select("goods_no", at.alias("at"), F.lit(0).cast("long").alias("n"),
                                  F.lit(None).cast("long").alias("price"), "asked")
    events = (seen.withColumn("asked", F.lit(None).cast("long"))
              .unionByName(ask(F.col("asked"))).unionByName(ask(F.col("asked") - span))
              .withColumn("stretch", F.col("at") - F.pmod("at", F.lit(span))))
    stretch = Window.partitionBy("goods_no", "stretch")
    until = stretch.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    since = stretch.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    figure = lambda f: F.when(F.col("at") == F.col("asked"), f.over(until)).otherwise(f.over(since))
    return (events.select("goods_no", "asked", figure(F.sum("n")).alias("n"), figure(F.min("price")).alias("price"))
            .where(F.col("asked").isNotNull()).groupBy("goods_no", F.col("asked").alias("at"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_before"), F.min("price").alias("lowest_before")))


def real_discounts(catalog: DataFrame, pages: DataFrame, snapshots: DataFrame, hours: int = 720) -> DataFrame:
    """Each listing's advertised discount beside the one from the lowest price of the ``hours`` before.

    ``catalog`` needs ``captured_at``; ``pages`` comes from ``products.page_listings``. Prices of 0
    are unknown and do not count. A product that was cheaper before has a negative discount,
    one that was not seen before has none.
    """
    priced = catalog.where(F.col("sale_price") > 0).withColumn("at", F.unix_micros("captured_at"))
    seen = lambda rows, time: rows.where(F.col("sale_price") > 0).select("goods_no", F.unix_micros(time).alias("at"), "sale_price")
    sightings = seen(catalog, "captured_at").unionByName(seen(pages, "fetched_at")).unionByName(seen(snapshots, "captured_at"))
    before = prices_before(sightings, priced, hours * HOUR)
    real = C.discount_pct(C.discount_tenths("lowest_before", "sale_price"))
    return priced.join(before, ["goods_no", "at"], "left").select(
        "listing_id", "goods_no", "sale_price", F.coalesce("n_before", F.lit(0)).alias("n_before"), "lowest_before",
        F.col("discount_pct").alias("advertised_pct"), F.when(F.col("lowest_before").isNotNull(), real).alias("real_pct"))


def publisher_share(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Each publisher's share of every shelf, and of all shelves together, month by month.

    A product counts once for each UTC day on which a shelf shows it. ``products`` gives the
    publisher of each ``goods_no``; products without one share the name ''.
    """
    days = snapshots.select("category_id", utc_date(F.col("captured_at")).alias("day"), "goods_no").distinct()
    # A product on several shelves on one day counts on the first of them for all shelves together.
    first = days.groupBy("day", "goods_no").agg(F.min("category_id").alias("category_id"), F.count("*").alias("shelves"))
    shown = (days.join(first, ["day", "goods_no", "category_id"], "left")
             .join(products.select("goods_no", C.publisher_name("publisher").alias("publisher")), "goods_no", "left")
             .groupBy(F.date_format("day", "yyyy-MM").alias("month"), "category_id", F.coalesce("publisher", F.lit("")).alias("publisher"))
             .agg(F.count("*").alias("n_days"), F.count("shelves").alias("counted")))
    # From here on there is at most one row for each month, shelf and publisher.
    total = lambda name, *keys: F.sum(name).over(Window.partitionBy(*keys))
    return (shown.withColumn("all_days", total("counted", "month", "publisher"))
            .select("month", "category_id", "publisher", "n_days", (F.col("n_days") / total("n_days", "month", "category_id")).alias("share"),
                    "all_days", (F.col("all_days") / total("counted", "month")).alias("all_share")))


def contributors(catalog: DataFrame) -> DataFrame:
    """Authors and translators with their numbers of products and listings and their best rank."""
    named = catalog.select("goods_no", "rank", F.explode(C.credited_people("author")).alias("by"))
    return named.groupBy("by.person", "by.role").agg(
        F.count_distinct("goods_no").alias("n_products"), F.count("*").alias("n_listings"),
        F.min(F.when(F.col("rank") > 0, F.col("rank"))).alias("best_rank"))


_PAIR = ["category_id", "measure_a", "measure_b"]


def _places(cells: DataFrame, side: str) -> DataFrame:
    """Twice the distance of each value's place from the middle one, equal values sharing a place.

    Values are counted in blocks of 1,000 first, so that no task orders all values of a shelf.
    """
    block = F.col(side) - F.pmod(side, F.lit(1000))
    values = cells.groupBy(*_PAIR, side).agg(F.sum("n").alias("m")).withColumn("block", block)
    group = Window.partitionBy(*_PAIR)
    blocks = values.groupBy(*_PAIR, "block").agg(F.sum("m").alias("size")).select(
        *_PAIR, "block", (F.sum("size").over(group.orderBy("block")) - F.col("size")).alias("start"),
        F.sum("size").over(group).alias("total"))
    upto = F.sum("m").over(Window.partitionBy(*_PAIR, "block").orderBy(side))
    return values.join(blocks, [*_PAIR, "block"]).select(
        *_PAIR, side, (2 * (F.col("start") + upto) - F.col("m") - F.col("total")).cast("double").alias(f"place_{side}"))


def discount_correlation(catalog: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """How discount, price, popularity and rank go together on every shelf, by Spearman's coefficient.

    Each pair of measures uses the listings in which both are known: above 0, and for the
    discount both prices. Without two different values of each there is no coefficient.
    """
    known = lambda name: F.when(F.col(name) > 0, F.col(name)).cast("long")
    measures = {"discount_int": F.when((F.col("list_price") > 0) & (F.col("sale_price") > 0), F.col("discount_int")).cast("long"),
                **{name: known(name) for name in ("rank", "sale_index", "sale_price")}}
    pairs = F.array(*(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), measures[a].alias("a"), measures[b].alias("b"))
                      for a, b in combinations(sorted(measures), 2)))
    rows = catalog.join(crawl_runs.select("crawl_id", "category_id"), "crawl_id").select("category_id", F.explode(pairs).alias("pair"))
    # Null values stay here, so that a pair without a single common row is listed too.
    cells = rows.groupBy("category_id", "pair").agg(F.count("*").alias("n")).select("category_id", "pair.*", "n")
    both = cells.where("a IS NOT NULL AND b IS NOT NULL")
    total = lambda x, y: F.sum(F.col("n") * F.col(x) * F.col(y))
    spread = F.sqrt(total("place_a", "place_a")) * F.sqrt(total("place_b", "place_b"))
    found = both.join(_places(both, "a"), [*_PAIR, "a"]).join(_places(both, "b"), [*_PAIR, "b"]).groupBy(*_PAIR).agg(
        F.sum("n").alias("n_rows"), (total("place_a", "place_b") / F.nullif(spread, F.lit(0.0))).alias("correlation"))
    return cells.select(*_PAIR).distinct().join(found, _PAIR, "left").select(
        *_PAIR, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "correlation")


def estimated_popularity(catalog: DataFrame, learn_from: Column) -> DataFrame:
    """The catalogue with an ``estimate`` of each listing's popularity, and missing scores filled in with it.

    Popularity falls with a power of the bestseller rank, fitted on the known scores (above 0)
    where ``learn_from`` is true; listings without a rank get the typical score. Estimates stay
    within the scores learned from. ``sale_index_estimated`` marks filled scores. Without any
    score to learn from, estimates are null and nothing is filled.
    """
    score, place = F.ln("sale_index"), F.when(F.col("rank") > 0, F.ln("rank"))
    fit = catalog.where((F.col("sale_index") > 0) & learn_from).agg(
        F.regr_slope(score, place).alias("slope"), F.regr_intercept(score, place).alias("start"),
        F.avg(score).alias("typical"), F.min(score).alias("least"), F.max(score).alias("most")).first()
    value = {name: F.lit(figure).cast("double") for name, figure in fit.asDict().items()}
    expected = F.coalesce(value["start"] + value["slope"] * place, value["typical"])
    estimate = F.when(value["typical"].isNotNull(), F.exp(F.greatest(value["least"], F.least(value["most"], expected))))
    filled = (F.col("sale_index") <= 0) & F.col("estimate").isNotNull()
    return (catalog.withColumn("estimate", estimate).withColumn("sale_index_estimated", filled)
            .withColumn("sale_index", F.when(filled, F.round("estimate").cast("long")).otherwise(F.col("sale_index"))))
