"""Source mixing, source audits and importance sampling against brute force. All texts are made up."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import pytest

from shelfwise.llm import importance_sampling, source_divergence, source_mixing
from shelfwise.session import ship_package

DOCS = "doc_id long, text string, lang string, source string, n long, size int, term string"  # with clashing extra columns
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, rows):
    ship_package(spark)
    return spark.createDataFrame([(*row, 7, 7, "x") for row in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    text = lambda n: " ".join(draw.choice(["one", "Two", "tres", "vier", "été", "x9", "İx", "#", "a-b", f"w{draw.randrange(60)}"])
                              for _ in range(n))
    made = [(k, text(draw.randrange(60)), draw.choice(["en", "de", None]), draw.choice(["a", "b", "ç", "Z", None])) for k in range(200)]
    copy = text(30)
    made += [(k, copy, "en", "b" if k % 3 else "a") for k in range(200, 260)]  # one large group of copies
    return made + [(260, None, "fr", "a"), (261, "", "fr", "b"), (262, " \n ", "en", ""), (None, text(40), "en", "a"),
                   (263, text(9000), "en", "long"), (264, "y" * 5000, None, None), (7, made[7][1], "en", "a"), (7, made[7][1], "en", "a")]


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def targets(sizes, weights, most):
    """Share by weight again and again until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    done, free = {}, set(order)
    while free:
        rest, total = sum(sizes.values()) - sum(done.values()), sum(weight[s] for s in free)
        over = {s: most * sizes[s] for s in free if rest * weight[s] / total > most * sizes[s]}
        done |= over or {s: rest * weight[s] / total for s in free}
        free -= set(done)
    return done


def test_mix_takes_whole_documents_up_to_the_targets(spark, rows):
    docs = frame(spark, rows)
    got = source_mixing.mix_sources(docs).collect()
    assert collections.Counter((r.doc_id, r.source, r["size"]) for r in got) == collections.Counter(
        (k, source, len(words(text))) for k, text, _, source in rows)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken in {times * r["size"] for times in range(4)}
    wanted = targets(sizes, (5, 2, 1), 3)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    # The source of a single long text can only be taken as a whole.
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes if s != "long") and taken["long"] % 9000 == 0
    assert collections.Counter(got) == collections.Counter(source_mixing.mix_sources(docs.repartition(7)).collect())


def test_budgets_are_met_as_nearly_as_brute_force_can():
    draw = random.Random(2)
    for _ in range(300):
        counts = {size: draw.randrange(1, 4) for size in draw.sample(range(1, 40), 5)}
        budget = draw.randrange(sum(s * n for s, n in counts.items()) + 1)
        taken = source_mixing.fit_budget(counts, budget)
        assert all(0 <= taken[s] <= n for s, n in counts.items())
        # An even share of each length is taken first; the rest is fitted at best.
        total = sum(s * n for s, n in counts.items())
        sure = {s: n * budget // total for s, n in counts.items()}
        sums = [sum(s * k for s, k in zip(counts, ks)) for ks in itertools.product(*(range(sure[s], n + 1) for s, n in counts.items()))]
        assert abs(sum(s * k for s, k in taken.items()) - budget) == min(abs(s - budget) for s in sums)
    large = source_mixing.fit_budget({300_000: 40, 7_001: 900, 350: 10 ** 12, 3: 5}, 10 ** 14 + 1)
    assert abs(sum(s * n for s, n in large.items()) - 10 ** 14 - 1) <= 350 / 2
    assert source_mixing.fit_budget({10 ** 6: 3}, 600_000) == {10 ** 6: 1}


def audited(rows):
    counts = collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    documents = collections.defaultdict(collections.Counter)
    for _, text, lang, source in rows:
        found = words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        counts[lang or ""][source or ""].update(found)
        documents[lang or ""].update(set(found))
    result = set()
    for lang, sources in counts.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // size for t in kept}
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), collections.Counter()))
        difference = lambda a, b, t: (a[t] - b[t]) ** 2 // b[t]
        for s in sources:
            pairs = [(-sum(difference(p[s], p[o], t) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-difference(p[s], q, t), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:200])):
                result |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(sorted(found), 1)}
    return result


def test_audit_equals_brute_force(spark, rows):
    got = [tuple(r) for r in source_divergence.audit_sources(frame(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == audited(rows)


def test_shares_stay_exact_for_large_counts(spark):
    from pyspark.sql import functions as F

    cases = [(0, 1), (0, 7), (10 ** 13, 10 ** 13 + 7), (3 * 10 ** 12, 10 ** 13 + 9), (123_456_789_012, 987_654_321_098_765)]
    got = spark.createDataFrame(cases, "n long, size long").select(source_divergence.share(F.col("n"), F.col("size")).alias("p"))
    assert [r.p for r in got.collect()] == [1 + 10 ** 9 * (n + 1) // size for n, size in cases]


def drawn(rows, target, longest, buckets=10_000):
    def features(text):
        found = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        runs = found + ([" ".join(pair) for pair in zip(found, found[1:])] if longest == 2 else [])
        return len(found), [zlib.crc32(run.encode()) % buckets for run in runs]
    texts = [(doc_id, *features(text)) for doc_id, text, _, _ in rows]
    s = collections.Counter(b for _, _, found in texts for b in found)
    t = collections.Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    result, able = [], []
    for doc_id, n_words, found in texts:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        row = [doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        result.append(row)
        able += [row] if n_words >= 20 else []
    able.sort(key=lambda row: (-row[3], -1 if row[0] is None else row[0]))
    for k, row in enumerate(able[:len(able) // 10], 1):
        row[4] = k
    return collections.Counter(map(tuple, result))


@pytest.mark.parametrize("longest, head", [(1, 20_000), (2, 20_000), (2, 5)])
def test_drawn_documents_equal_brute_force(spark, rows, monkeypatch, longest, head):
    """Also where few words are frequent, so that most are hashed where they occur."""
    monkeypatch.setattr(importance_sampling, "HEAD", head)
    target = ["Two tres w5 w6 vier", None, "", "été One w5"]
    got = importance_sampling.resample(frame(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert collections.Counter((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()) == drawn(rows, target, longest)


def test_no_rows_give_no_rows(spark):
    docs = frame(spark, [])
    assert source_mixing.mix_sources(docs).count() == 0
    assert source_divergence.audit_sources(docs).count() == 0
    assert importance_sampling.resample(docs, docs).count() == 0
