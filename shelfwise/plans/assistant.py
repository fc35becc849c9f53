"""Book-assistant jobs over the stored request, catalogue and vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import retrieval as R
from shelfwise.operators import vectors as V
from shelfwise.operators.cell_index import CellIndex
from shelfwise.plans.common import catalog
from shelfwise.session import run_dir, shared_dir
from shelfwise.sources.tables import read_table
from shelfwise.streaming.store import BatchStore


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chat_requests")


def _hybrid(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.hybrid_retrieve(catalog(spark, base_dir), _requests(spark, base_dir),
                             read_table(spark, base_dir, "request_vectors"),
                             read_table(spark, base_dir, "vector_index"))


def decode_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed conditions decoded from every stored model reply."""
    return R.decode_conditions(_requests(spark, base_dir))


def route_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition or vector route of every request."""
    return R.route_requests(R.decode_conditions(_requests(spark, base_dir))).select("request_id", "route")


def describe_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applied-filter summary of every condition-route request."""
    return R.describe_filters(R.route_requests(R.decode_conditions(_requests(spark, base_dir))))


def strip_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions without filler words, as encoded for vector search."""
    return R.strip_stopwords(_requests(spark, base_dir))


def fallback_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword-only fallback conditions of every request."""
    return R.fallback_conditions(_requests(spark, base_dir))


def batch_condition_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition-search hits of every condition-route request."""
    routed = R.route_requests(R.decode_conditions(_requests(spark, base_dir)))
    conds = routed.where(F.col("route") == "numeric").select("request_id", *R.CONDITION_FIELDS)
    return R.batch_condition_search(catalog(spark, base_dir), conds, 5).select(
        "request_id", "position", "listing_id", "sale_price", "sale_index", "similarity")


def cosine_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most similar collection records for every request vector."""
    return V.cosine_top_k(read_table(spark, base_dir, "request_vectors"),
                          read_table(spark, base_dir, "vector_index"), 5, 64)


def similarity_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine hits at or above similarity 0.20."""
    return V.similarity_floor(cosine_top_k(spark, base_dir), 0.20).select(
        "request_id", "position", "listing_id", "similarity")


def hybrid_retrieve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked hits of every request from its route or the fallback."""
    return _hybrid(spark, base_dir).select(
        "request_id", "route", "position", "listing_id", "title", "sale_price", "sale_index",
        "similarity")


def build_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markdown book list of every request with hits."""
    return R.build_context(_hybrid(spark, base_dir))


def build_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition-extraction prompt and answer messages of every request."""
    return R.build_prompts(_requests(spark, base_dir), R.build_context(_hybrid(spark, base_dir)))


def format_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display strings of every hit."""
    return R.format_results(_hybrid(spark, base_dir))


def answer_summary(requests: DataFrame, hits: DataFrame, prompts: DataFrame) -> DataFrame:
    """One row per request: parse result, final route, hit ids in order, summary, messages."""
    routed = R.route_requests(R.decode_conditions(requests))
    summary = R.describe_filters(routed)
    # At most k hits per request are collected.
    per_req = hits.groupBy("request_id").agg(
        F.first("route").alias("hit_route"),
        F.count(F.lit(1)).cast("int").alias("n_hits"),
        F.array_sort(F.collect_list(F.struct("position", "listing_id"))).alias("_h"))
    return (routed.select("request_id", "parse_ok", "route")
            .join(per_req, "request_id", "left")
            .join(summary, "request_id", "left")
            .join(prompts.select("request_id", "messages"), "request_id", "left")
            .select("request_id", "parse_ok",
                    F.coalesce("hit_route", "route").alias("route"),
                    F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
                    F.coalesce(F.transform("_h", lambda s: s["listing_id"]),
                               F.array().cast("array<bigint>")).alias("hit_ids"),
                    "summary", "messages"))


def answer_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole assistant job: writes the hits table and the prompts table, returns a summary.

    Hits and prompts are written once to ``out_dir`` (a fresh folder under the shared
    checkpoint folder by default); the summary is read back from the written tables.
    """
    out = out_dir or run_dir(spark, "answer_requests")
    requests = _requests(spark, base_dir)
    hits = _hybrid(spark, base_dir)
    hits.write.mode("errorifexists").parquet(f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    prompts = R.build_prompts(requests, R.build_context(hits))
    prompts.write.mode("errorifexists").parquet(f"{out}/prompts")
    prompts = spark.read.parquet(f"{out}/prompts")
    return answer_summary(requests, hits, prompts)


def request_session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: requests, answered requests, distinct questions, first and last ask."""
    requests = _requests(spark, base_dir)
    answered = _hybrid(spark, base_dir).select("request_id").distinct().withColumn("_a", F.lit(1))
    return (requests.join(answered, "request_id", "left")
            .groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count("_a").alias("n_answered"),
                 F.count_distinct("question").alias("n_distinct_questions"),
                 F.min("asked_at").alias("first_asked"),
                 F.max("asked_at").alias("last_asked")))


def repeated_question_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each distinct pair of question and model reply once and share the hits.

    The representative of a group of equal requests is its smallest request id, searched
    with the first usable vector of the group; every request gets the representative's hits. Returns per request the
    representative, route, hit count and hit ids.
    """
    requests = _requests(spark, base_dir)
    vectors = read_table(spark, base_dir, "request_vectors")
    keyed = (requests.join(vectors, "request_id", "left")
             .withColumn("_k", F.sha2(F.to_json(F.struct("question", "model_reply")), 256)))
    usable = F.exists("embedding", lambda x: x != 0)
    rep = keyed.groupBy("_k").agg(
        F.min("request_id").alias("rep_id"),
        F.min_by("embedding", F.when(usable, F.col("request_id"))).alias("_vector"))
    reps = (keyed.join(rep, "_k").where(F.col("request_id") == F.col("rep_id"))
            .withColumn("embedding", F.col("_vector")))
    hits = R.hybrid_retrieve(catalog(spark, base_dir), reps.select(requests.columns),
                             reps.where(F.col("embedding").isNotNull()).select("request_id", "embedding"),
                             read_table(spark, base_dir, "vector_index"))
    summary = answer_summary(reps.select(requests.columns), hits,
                             reps.select("request_id", F.lit(None).alias("messages")))
    shared = keyed.join(rep, "_k").select("request_id", "rep_id")
    return shared.join(summary.withColumnRenamed("request_id", "rep_id"), "rep_id").select(
        "request_id", "rep_id", "route", "n_hits", "hit_ids")


def _index(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vector_index")


def attach_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows paired with their stored vectors."""
    return V.attach_vectors(catalog(spark, base_dir), read_table(spark, base_dir, "book_vectors")).select(
        "listing_id", "title", "embedding", "dim")


def index_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collection records of catalogue rows with usable vectors."""
    return V.index_records(catalog(spark, base_dir), read_table(spark, base_dir, "book_vectors"), 64)


def upsert_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge fresh records into the stored collection and write the result as a new version."""
    out = out_dir or run_dir(spark, "vector_index")
    merged = V.upsert_index(_index(spark, base_dir), index_records(spark, base_dir))
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def index_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild, keep or load decision for the stored collection."""
    return V.index_status(_index(spark, base_dir), catalog(spark, base_dir))


def build_vector_index(spark: SparkSession, base_dir: str, strict: bool = False,
                       out_dir: str | None = None) -> DataFrame:
    """Whole indexing job: decide from the status, then keep or upsert a new version.

    The one-row status is written next to the new version and logged; in strict mode
    the job fails when a catalogue row has no vector.
    """
    out = out_dir or run_dir(spark, "build_vector_index")
    index = _index(spark, base_dir)
    cat = catalog(spark, base_dir)
    status = V.index_status(index, cat)
    status.write.mode("errorifexists").parquet(f"{out}/status")
    action = spark.read.parquet(f"{out}/status").first()["action"]
    print(f"vector collection status: {action}")
    if action == "keep":
        return index.select("id", "listing_id", "document", "embedding")
    vectors = read_table(spark, base_dir, "book_vectors")
    if strict:
        V.attach_vectors(cat, vectors, strict=True)
    merged = V.upsert_index(index, V.index_records(cat, vectors, 64))
    merged.write.mode("errorifexists").parquet(f"{out}/collection")
    return spark.read.parquet(f"{out}/collection").select("id", "listing_id", "document", "embedding")


def sync_vector_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Make the collection follow the catalogue: a new stored version, and what was done to each record.

    The version is stored by action; ``vectors.read_collection`` leaves out the removed records.
    """
    out = out_dir or run_dir(spark, "synced_index")
    changes = V.compare_collections(_index(spark, base_dir), index_records(spark, base_dir),
                                    read_table(spark, base_dir, "book_listings"))
    changes.write.partitionBy("action").parquet(out)
    return spark.read.schema(changes.schema).parquet(out).select("id", "listing_id", "action")


_PLACES = "folder string"


def stored_index(spark: SparkSession, collection: DataFrame, questions: DataFrame, dim: int = 64) -> CellIndex:
    """The search index of a collection: opened if one was stored for the same vectors, else built.

    ``questions`` are vectors like those it will be asked; they matter only when it is built.

    Indexes lie in the shared folder under a fingerprint of what they hold. A finished one is
    named in the list of places, so a build that was cut short is never opened.
    """
    vectors = V.indexed_vectors(collection, dim)
    n, mark = vectors.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "embedding"))).first()
    places = BatchStore(spark, f"{shared_dir(spark)}/shelfwise/search_index/{n}_{mark}", _PLACES)
    known = places.read().first()
    if known:
        return CellIndex(spark, known.folder)
    folder = run_dir(spark, "cell_index")
    CellIndex.build(vectors, folder, queries=questions.where(V.finite_vector("embedding", dim)))
    places.write(spark.createDataFrame([(folder,)], _PLACES), 0)
    return CellIndex(spark, places.read().first().folder)


def approx_cosine_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate five nearest records for every request vector, from the stored search index."""
    collection, questions = _index(spark, base_dir), read_table(spark, base_dir, "request_vectors")
    return V.search_index(stored_index(spark, collection, questions), questions, collection).select(
        "request_id", "position", "listing_id", "similarity")


def maintain_search_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a search index, let it follow the changes of the collection, reopen it and answer requests."""
    out = out_dir or run_dir(spark, "search_index")
    questions = read_table(spark, base_dir, "request_vectors")
    CellIndex.build(V.indexed_vectors(_index(spark, base_dir)), out, queries=questions.where(V.finite_vector("embedding", 64)))
    version = f"{out}/collection"
    sync_vector_index(spark, base_dir, version)
    changes = spark.read.parquet(version)
    new = changes.where(F.col("action").isin("add", "update"))
    usable = V.indexed_vectors(new)
    gone = changes.where("action = 'remove'").select("id").unionByName(new.select("id").join(usable, "id", "left_anti"))
    CellIndex(spark, out).apply(usable, gone)
    hits = V.search_index(CellIndex(spark, out), questions, V.read_collection(changes))
    return hits.select("request_id", "position", "id", "similarity", "meta.title", "meta.sale_price")


def coverage_by_day(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Per UTC asking day and routed path: requests answered directly, by fallback, or not."""
    routed = R.route_requests(R.decode_conditions(requests, keep=("asked_at",)))
    # One row per request with hits: the route that answered it.
    answered = hits.groupBy("request_id").agg(F.first("route").alias("answered_by"))
    micros = F.unix_micros("asked_at")
    day = F.date_from_unix_date(F.call_function(
        "div", micros - F.pmod(micros, F.lit(86_400_000_000)), F.lit(86_400_000_000)).cast("int"))
    return (routed.join(answered, "request_id", "left")
            .groupBy(day.alias("ask_day"), "route")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(F.col("answered_by") == F.col("route")).alias("n_answered"),
                 F.count_if(F.col("answered_by") == "fallback").alias("n_fallback"),
                 F.count_if(F.col("answered_by").isNull()).alias("n_unanswered")))


def answer_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many requests each day were answered by their own route, by the fallback, or not."""
    return coverage_by_day(_requests(spark, base_dir), _hybrid(spark, base_dir))
