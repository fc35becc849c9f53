"""Condition search (single and batched), cosine search against NumPy, collection upkeep."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T
from shelfwise.operators import vectors as V
from shelfwise.operators.blocked import blocked_candidates, keep_top_k
from shelfwise.operators.catalog import prepare_catalog
from shelfwise.schema import TABLES


def small_catalog(spark):
    # Made-up listings for the test: ties, zero prices, a regex character in a title,
    # a keyword only in the subtitle and repeated products.
    rows = []
    for i in range(1, 41):
        title = ["파이썬 입문", "C++ 기초", "자바", "SQL (개정판)"][i % 4]
        subtitle = "gizmo 가이드" if i % 7 == 0 else ""
        rows.append((i, "c1", None, i % 11, str(1000 + i % 9), title, subtitle, f"저자{i % 5}",
                     f"출판{i % 3}", "2024년 3월", str((i * 37) % 50 * 1000), "50000", "10",
                     str((i * 7919) % 100000), "9.1", "3"))
    return prepare_catalog(spark.createDataFrame(rows, TABLES["book_listings"]))


def _vec(rng, d=8):
    return [float(x) for x in rng.normal(size=d)]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_cosine_top_k_matches_numpy(spark, broadcast_rows):
    rng = np.random.default_rng(7)
    d = 8
    recs = [(f"book_{i}", i, _vec(rng, d)) for i in range(60)]
    recs.append(("book_60", 60, recs[5][2]))          # an exact tie with book_5
    recs.append(("book_61", 61, [0.0] * d))           # zero norm: never a hit
    recs.append(("book_62", 62, _vec(rng, d - 1)))    # wrong length: never a hit
    meta = "struct<title:string,author:string,publisher:string,pub_date:string,sale_price:bigint," \
           "list_price:bigint,discount_int:int,rank:int,link:string>"
    index = spark.createDataFrame(
        [(i, lid, f"t{lid}", e, (f"t{lid}", "", "", "", 0, 0, 0, 0, ""), None) for i, lid, e in recs],
        f"id string, listing_id long, document string, embedding array<float>, meta {meta}, "
        "indexed_at timestamp")
    queries = [(q, _vec(rng, d)) for q in range(12)] + [(12, None), (13, [0.0] * d), (14, recs[5][2])]
    qdf = spark.createDataFrame(queries, "request_id long, embedding array<float>")
    got = V.cosine_top_k(qdf, index, 5, d, query_block_rows=4, item_block_rows=9,
                         broadcast_rows=broadcast_rows).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.request_id, []).append((r.position, r.listing_id, r.similarity))
    usable = [(lid, np.asarray(e, dtype=np.float32).astype(np.float64)) for _, lid, e in recs[:61]]
    for q, e in queries:
        if e is None or not np.any(e):
            assert q not in by_q
            continue
        qv = np.asarray(e, dtype=np.float32).astype(np.float64)
        sims = [(-(qv @ v) / (np.linalg.norm(qv) * np.linalg.norm(v)), lid) for lid, v in usable]
        expect = [lid for _, lid in sorted(sims)[:5]]
        assert [lid for _, lid, _ in sorted(by_q[q])] == expect
    assert [lid for _, lid, _ in sorted(by_q[14])][:2] == [5, 60]
    floor = V.similarity_floor(V.cosine_top_k(qdf, index, 5, d), 0.5).collect()
    assert all(r.similarity >= 0.5 for r in floor)


def test_cosine_search_compares_only_vectors_and_few_of_equal_ones(spark, monkeypatch):
    """Titles are not copied with the vectors, and of 40 equal records the first is compared."""
    seen = {}

    def watched(queries, items, *rest, **options):
        seen.update(columns=set(items.columns), rows=items.count())
        return blocked_candidates(queries, items, *rest, **options)

    monkeypatch.setattr(V, "blocked_candidates", watched)
    meta = ("t", "", "", "", 0, 0, 0, 0, "")
    index = spark.createDataFrame([(f"book_{i}", i, "t", [1.0, 2.0] if i < 40 else [2.0, float(i)], meta, None) for i in range(50)],
                                  TABLES["vector_index"])
    asked = spark.createDataFrame([(1, [1.0, 2.0])], "request_id long, embedding array<float>")
    assert [r.listing_id for r in V.cosine_top_k(asked, index, 5, 2).orderBy("position").collect()] == [0, 1, 2, 3, 4]
    assert seen == {"columns": {"row", "listing_id", "embedding"}, "rows": 11}


def test_cosine_search_ranks_few_candidates_of_many_small_partitions(spark, monkeypatch):
    """Each task adds k candidates per request, so 200 small partitions are read by few tasks."""
    counted = []

    def watched(candidates, *rest, **options):
        counted.append(candidates.count())
        return keep_top_k(candidates, *rest, **options)

    monkeypatch.setattr(V, "keep_top_k", watched)
    monkeypatch.setattr(V, "materialize", lambda rows: rows.repartition(200).localCheckpoint())
    meta = ("t", "", "", "", 0, 0, 0, 0, "")
    index = spark.createDataFrame([(f"book_{i}", i, "t", [1.0, float(i)], meta, None) for i in range(1000)], TABLES["vector_index"])
    asked = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "request_id long, embedding array<float>")
    assert V.cosine_top_k(asked, index, 5, 2).count() == 100
    assert counted[0] <= 20 * 5 * max(16, spark.sparkContext.defaultParallelism)


def test_small_block_joins_deal_queries_and_keep_items_together(spark):
    """More blocks of items would each add k candidates per query."""
    schema = T.StructType().add("q", "long").add("n", "long")
    one_cell = lambda q, it: pd.DataFrame({"q": q["q"], "n": len(it)})
    queries, items = spark.range(3000).toDF("q"), spark.range(5000).toDF("i")
    cells = blocked_candidates(queries, items, "q", "i", one_cell, schema).collect()
    assert sorted(row.q for row in cells) == list(range(3000)) and {row.n for row in cells} == {5000}


def test_block_joins_deal_each_cell_to_a_task_of_its_own(spark):
    """Two of the large cells in one task would double the time of the whole join."""
    schema = T.StructType().add("task", "long")
    where = lambda q, it: pd.DataFrame({"task": [TaskContext.get().partitionId()]})
    queries, items = spark.range(1600).toDF("q"), spark.range(200).toDF("i")
    tasks = [row.task for row in blocked_candidates(queries, items, "q", "i", where, schema, 100, 100).collect()]
    assert len(tasks) == len(set(tasks)) == 32


def test_many_items_are_scanned_by_several_tasks_a_core(spark):
    schema = T.StructType().add("q", "long").add("i", "long")
    first = lambda q, it: pd.DataFrame({"q": q["q"], "i": it["i"].min()})
    queries, items = spark.range(1).toDF("q"), spark.range(0, 6_000_000, 1, 60).toDF("i")
    found = blocked_candidates(queries, items, "q", "i", first, schema, n_items=6_000_000, order=[("i", True)], k=1, broadcast_rows=10)
    assert found.count() == max(16, min(60, 4 * spark.sparkContext.defaultParallelism))
    assert found.agg(F.min("i")).first()[0] == 0


def test_equal_vectors_alone_share_a_key(spark):
    rows = [(i, [float(i // 2), 1.0, -2.5]) for i in range(2000)] + [(5000, [1.0, 0.0, -2.5]), (5001, [1.0, -2.5])]
    keys = spark.createDataFrame(rows, "i long, v array<float>").select("i", "v", V.vector_key("v").alias("k")).toPandas()
    assert keys.k.nunique() == 1002 and (keys[keys.i < 2000].groupby("k").size() == 2).all() and set(keys.k.map(len)) == {16}


def test_cosine_kernel_finds_the_best_over_several_tiles():
    draw = np.random.default_rng(5)
    held, asked = draw.normal(size=(3000, 16)).astype(np.float32), draw.normal(size=(70, 16)).astype(np.float32)
    records = pd.DataFrame({"row": np.arange(3000), "listing_id": np.arange(3000), "embedding": list(held)})
    queries = pd.DataFrame({"qkey": [bytes([n]) for n in range(70)], "embedding": list(asked)})
    got = V.cosine_kernel(5, queries=32, records=700)(queries, records)
    for n in range(70):
        exact = V.exact_cosine(asked[n].astype(np.float64)[None, :], held.astype(np.float64))
        assert got[got.qkey == bytes([n])].listing_id.tolist() == np.argsort(-exact, kind="stable")[:5].tolist()


def test_upsert_is_idempotent_and_status(spark):
    meta = ("t", "", "", "", 0, 0, 0, 0, "")
    schema = TABLES["vector_index"]
    # Made-up records; "b\ufffd" stands for a document damaged by a bad decode.
    old = spark.createDataFrame([("book_1", 1, "a", [1.0], meta, None),
                                 ("book_2", 2, "b\ufffd", [1.0], meta, None)], schema)
    new = spark.createDataFrame([("book_2", 2, "b", [2.0], meta), ("book_3", 3, "c", [3.0], meta)],
                                "id string, listing_id long, document string, embedding array<float>, "
                                f"meta {schema['meta'].dataType.simpleString()}")
    once = V.upsert_index(old, new)
    twice = V.upsert_index(once, new)

    def key(df):
        return sorted((r.id, r.document, tuple(r.embedding)) for r in df.collect())

    assert key(once) == key(twice) == [("book_1", "a", (1.0,)), ("book_2", "b", (2.0,)),
                                       ("book_3", "c", (3.0,))]
    cat = spark.range(5).withColumnRenamed("id", "listing_id")
    assert V.index_status(old, cat).first().action == "rebuild"
    assert V.index_status(once, cat.limit(3)).first().action == "keep"
    assert V.index_status(once, cat).first().action == "load"
    assert V.index_status(old.limit(0), cat.limit(0)).first().action == "load"
