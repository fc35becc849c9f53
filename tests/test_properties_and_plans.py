"""Property tests of the cleaning rules and checks of the physical plans."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import clean as C

# Text made of the characters the rules care about, plus some that must be ignored.
ALPHABET = list("0123456789.,-+ 원년월저등 　ａ１２") + ["٣", "\t", "x"]
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=40, max_size=80)


def py_clean_int(t):
    digits = "".join(ch for ch in t or "" if ch in "0123456789")
    return int(digits) if digits and int(digits) < 2 ** 63 else 0


def py_clean_float(t):
    m = re.search(r"[0-9]+(?:\.[0-9]+)?", t or "", flags=re.ASCII)
    return float(m.group(0)) if m else 0.0


def py_coerce(t):
    s = (t or "").strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s, flags=re.ASCII):
        return 0
    whole = int(s.split(".")[0])
    return whole if -(2 ** 63) <= whole < 2 ** 63 else 0


def py_year(t):
    m = re.search(r"[0-9]{4}", t or "", flags=re.ASCII)
    return int(m.group(0)) if m else None


def py_ym(t):
    m = re.search(r"([0-9]{4})년\s*([0-9]{1,2})월", t or "")
    return (int(m.group(2)), f"{m.group(1)}-{int(m.group(2)):02d}") if m else (None, None)


@settings(max_examples=6, deadline=None)
@given(values=texts)
def test_cleaning_rules_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = df.select("i", C.clean_int("t").alias("a"), C.clean_float("t").alias("b"),
                    C.coerce_numeric("t").alias("c"), C.pub_year("t").alias("y"),
                    C.pub_month("t").alias("m"), C.pub_ym("t").alias("ym")).orderBy("i").collect()
    for r, v in zip(got, values):
        assert r.a == py_clean_int(v), v
        assert r.b == py_clean_float(v), v
        assert r.c == py_coerce(v), v
        assert r.y == py_year(v), v
        assert (r.m, r.ym) == py_ym(v), v


@settings(max_examples=4, deadline=None)
@given(pairs=st.lists(st.tuples(st.integers(0, 10 ** 7), st.integers(0, 10 ** 7)), min_size=20, max_size=60))
def test_discount_matches_exact_rational(spark, pairs):
    from fractions import Fraction

    df = spark.createDataFrame(pairs, "l long, s long")
    t = C.discount_tenths("l", "s")
    got = df.select(C.discount_pct(t).alias("p"), C.discount_int(t).alias("i")).collect()
    for (lp, sp), r in zip(pairs, got):
        if lp <= 0:
            assert (r.p, r.i) == (0.0, 0)
            continue
        x = Fraction(1000 * (lp - sp), lp)
        tenths = int(abs(x) + Fraction(1, 2)) * (1 if x >= 0 else -1)
        assert r.p == tenths / 10 and r.i == int(tenths / 10)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_survive_repartitioning(spark, sf001):
    from shelfwise.operators import analytics as A
    from shelfwise.plans.common import catalog

    cat = catalog(spark, sf001)
    for fn in (A.overview_metrics, lambda c: A.top_publishers(c, 15), A.discount_bands,
               lambda c: A.price_box_stats(c, 10)):
        a = fn(cat)
        b = fn(cat.repartition(13, F.col("publisher")))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
