"""Jobs without reference SQL, checked against plain-Python brute force at sf0.01."""

import unicodedata

import duckdb
import numpy as np

from shelfwise.plans import assistant
from tests.frames import duck


def _key(s):
    return "" if s is None else unicodedata.normalize("NFKC", s).lower()


def test_approx_cosine_recall_and_exact_similarities(spark, sf001):
    exact = assistant.cosine_top_k(spark, sf001).select("request_id", "listing_id", "similarity").toPandas()
    approx = assistant.approx_cosine_top_k(spark, sf001).toPandas()
    truth = exact.groupby("request_id")["listing_id"].apply(set)
    found = approx.groupby("request_id")["listing_id"].apply(set)
    assert set(found.index) == set(truth.index)
    recall = np.mean([len(truth[q] & found[q]) / len(truth[q]) for q in truth.index])
    assert recall >= 0.9
    assert (approx.groupby("request_id").size() == exact.groupby("request_id").size()).all()
    con = duck(sf001)
    vecs = dict(con.execute("SELECT request_id, embedding FROM request_vectors").fetchall())
    recs = dict(con.execute("SELECT listing_id, embedding FROM vector_index").fetchall())
    for r in approx.head(200).itertuples():
        q = np.asarray(vecs[r.request_id], dtype=np.float64)
        v = np.asarray(recs[r.listing_id], dtype=np.float64)
        assert abs(r.similarity - q @ v / (np.linalg.norm(q) * np.linalg.norm(v))) < 1e-6


def _clean_int(t):
    digits = "".join(ch for ch in (t or "") if "0" <= ch <= "9")
    return int(digits) if digits and int(digits) < 2 ** 63 else 0


def _coerce(t):
    import re
    s = (t or "").strip()
    return int(s.split(".")[0]) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) and \
        abs(int(s.split(".")[0])) < 2 ** 63 else 0


def test_answer_coverage_adds_up(spark, sf001):
    cov = assistant.answer_coverage(spark, sf001).collect()
    hits = assistant.hybrid_retrieve(spark, sf001).toPandas()
    answered = hits.groupby("request_id")["route"].first()
    routes = {r.request_id: r.route for r in assistant.route_requests(spark, sf001).collect()}
    assert sum(r.n_requests for r in cov) == len(routes)
    for route in ("numeric", "vector"):
        ids = [q for q, rt in routes.items() if rt == route]
        own = sum(1 for q in ids if answered.get(q) == route)
        fb = sum(1 for q in ids if answered.get(q) == "fallback")
        assert sum(r.n_answered for r in cov if r.route == route) == own
        assert sum(r.n_fallback for r in cov if r.route == route) == fb
        assert sum(r.n_unanswered for r in cov if r.route == route) == len(ids) - own - fb
