"""Corpus operators against brute force, on small rows built here. All texts are made up."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shelfwise.llm import (
    bpe_automaton, decontamination, jaccard_join, licence_scan, pii_tagger, quality_classifier,
    quality_forest, sharding, suffix_dedup, warc_bundles,
)
from shelfwise.llm.storage import DROP_SHUFFLES, sampled, stored
from shelfwise.llm.text_stats import text_statistics
from shelfwise.session import ship_package

DOCS = "doc_id long, text string, hash int, label string"  # with extra columns whose names clash


def words(draw, n, size=400):
    return " ".join(f"w{draw.randrange(size)}" for _ in range(n))


def frame(spark, texts):
    ship_package(spark)
    return spark.createDataFrame([(k, text, 0, "x") for k, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    base = [words(draw, 200, 5000) for _ in range(12)]
    near = []
    for text in base[:6]:
        changed = text.split()
        for k in draw.sample(range(200), 4):
            changed[k] = "new"
        near.append(" ".join(changed))
    return [None, "", " \n", "One", "one", "a b c d", *base, *near, base[0].upper(), base[1], base[1] * 3,
            "x" * 3000, "short\nshort\nshort é#", words(draw, 20_000, 50)]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = [shingles(t) for t in texts]
    name = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    name[a] = name[b] = min(name[a], name[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame(spark, texts)).collect()}
    assert got == {k: (len(s), name[k]) for k, s in enumerate(sets)}


def test_one_row_of_each_group_of_copies_stays(spark, texts):
    ship_package(spark)
    one, near, other, third = texts[6], texts[18], texts[13], texts[14]
    rows = [(3, one), (3, one), (3, one), (5, near), (None, one), (None, other), (None, other), (8, third), (8, texts[15]),
            (9, ""), (9, ""), (10, None)]
    docs = spark.createDataFrame([(k, text, "x") for k, text in rows], "doc_id long, text string, label string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(
        [(3, one), (None, other), (8, third), (8, texts[15]), (9, ""), (10, None)])


def test_a_common_shingle_alone_makes_no_region(spark):
    """Sixty sets share one shingle, but only the two of each pair share enough to be linked."""
    rows = [(0, k, 100) for k in range(60)] + [(1000 * (k // 2 + 1) + n, k, 100) for k in range(60) for n in range(38)]
    regions = jaccard_join._regions(spark.createDataFrame(rows, "shingle long, print long, size int"))
    assert sorted((r.node, r.component) for r in regions.collect()) == [(k, k // 2 * 2) for k in range(60)]


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {path for path in disk.getAllFiles().mkString("|").split("|") if "/shuffle_" in path}
    before, setting = files(), spark.conf.get(DROP_SHUFFLES)
    kept = stored(spark.range(1000).repartition(3, "id"), "numbers")
    assert files() <= before
    assert kept.count() == 1000
    assert spark.conf.get(DROP_SHUFFLES) == setting


def test_cells_lose_no_pair():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 10 ** 9, 40).astype(np.uint64)) for _ in range(700)]
    sets += [np.unique(np.append(s[:-2], np.uint64(k))) for k, s in enumerate(sets[:200])]
    wanted = {(k, 700 + k) for k in range(200)}
    assert wanted <= set(jaccard_join.close_pairs(sets))


def test_repeated_passages_equal_brute_force(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[k:k + 400] for d in data for k in range(len(d) - 399))
    wanted = {}
    for doc, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        wanted[doc] = (len(d), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = suffix_dedup.remove_repeats(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == wanted


def test_tokens_equal_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["<|endoftext|>a<|ENDOFTEXT|>", "ΑΣ Σ İ", "it's 'RE 12 \x85 é", "aaaa" * 9]
    tokenizer, all_texts = Tokenizer.from_file(path), texts + odd
    got = {r.doc_id: r.ids for r in bpe_automaton.encode_documents(frame(spark, all_texts), path).collect()}
    encoder = bpe_automaton.word_encoder(path)
    for k, text in enumerate(all_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[k] == ids
        assert bpe_automaton.decode(encoder, np.array(ids, int)) == tokenizer.decode(ids, skip_special_tokens=False)


def test_shards_are_balanced_and_gapless(spark):
    draw = random.Random(5)
    rows = sharding.sized(frame(spark, [None, ""] + ["x" * draw.randrange(200) for _ in range(4000)])).cache()
    usage = sharding.slot_usage(rows)
    first = sharding.rebalance(sharding.first_map(spark, 4), usage, 4)
    more = sharding.rebalance(first, usage, 5)
    for slot_map, shards in ((first, 4), (more, 5)):
        placed = sharding.assign(rows, slot_map, usage).toPandas()
        sizes = placed.groupby("shard")["size"].sum()
        assert len(sizes) == shards and sizes.max() < 1.01 * sizes.min()
        assert all(sorted(part) == list(range(len(part))) for _, part in placed.groupby("shard")["slot"])
    assert sharding.map_at(more, 2).exceptAll(sharding.map_at(first)).count() == 0


def test_leaks_are_found_with_replaced_words(spark, texts):
    item = [f"q{k}" for k in range(30)]
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    docs = [*texts, f"{texts[6]} {' '.join(item)}", f"start {' '.join(changed).upper()} end", " ".join(item[:9])]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(len(texts), 7), (len(texts) + 1, 7)}


def test_best_overlap_equals_brute_force():
    draw = random.Random(4)
    for _ in range(400):
        equal = [draw.random() < 0.75 for _ in range(draw.randrange(1, 30))]
        item = np.arange(len(equal))
        text = np.concatenate([[-1, -1], np.where(equal, item, -1)])
        most = max((sum(equal[a:b]) for a in range(len(equal)) for b in range(a + 1, len(equal) + 1)
                    if 5 * (b - a - sum(equal[a:b])) <= b - a), default=0)
        begin, end, count = decontamination._best_overlap(text, item, 2)
        assert count == most
        if count:
            part = equal[begin - 2:end - 2]
            assert part[0] and part[-1] and sum(part) == count and 5 * (len(part) - count) <= len(part)


def test_leaks_are_found_wherever_words_are_replaced(spark):
    item = [f"q{k}" for k in range(16)]
    replaced = [(3,), *itertools.combinations(range(1, 15), 3)]
    docs = [" ".join("other" if k in places else w for k, w in enumerate(item)) for places in replaced]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.equal_words for r in decontamination.find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {k: 16 - len(places) for k, places in enumerate(replaced)}


def test_archives_read_back_whole(spark):
    ship_package(spark)
    page = "<p>é</p>" * 30
    pages = spark.createDataFrame([(1, "u", page), (2, None, page), (3, "u", "tiny"), (4, "u", "tiny"), (5, "u", None)],
                                  "page_id long, url string, html string")
    index = warc_bundles.write_bundles(pages, warc_bundles.archive_folder(pages))
    got = {r.page_id: r for r in warc_bundles.read_records(index).collect()}
    assert [got[k].record_type for k in range(1, 6)] == ["response", "revisit", "response", "response", "response"]
    assert got[2].refers_to == 1 and got[2].payload_bytes == len(page.encode()) and bytes(got[1].payload).decode() == page
    assert warc_bundles.read_records(index.where("page_id = 3")).first().payload == b"tiny"
    assert warc_bundles.read_records(warc_bundles.write_bundles(pages.limit(0), warc_bundles.archive_folder(pages))).count() == 0


def test_licence_notices_are_named(spark, texts):
    docs = [*texts, "first line\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0"]
    got = {(r.doc_id, r.paragraph, r.family) for r in licence_scan.find_licences(frame(spark, docs)).collect()}
    assert got == {(len(texts), 1, "mit"), (len(texts) + 1, 0, "apache")}


def test_related_licences_are_told_apart(spark, texts):
    header = ("This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public\n"
              "License as published by the Free Software Foundation; either\nversion 3 of the License, or any later version.")
    kinds = {"lgpl": ("library", "Lesser General"), "agpl": ("program", "Affero General"), "gpl": ("program", "General")}
    docs = [*texts, *(header.format(*names) for names in kinds.values()), "w1 w2\nReleased under the ISC License"]
    got = [(r.doc_id - len(texts), r.family) for r in licence_scan.find_licences(frame(spark, docs)).collect()]
    assert sorted(got) == [*enumerate(kinds), (3, "isc")]
    assert licence_scan.find_licences(frame(spark, ["x"]).limit(0)).count() == 0


def test_wrapped_licence_notices_are_found_once(spark, texts):
    header = ("# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version 3 of the License, or\n"
              "# (at your option) any later version.")
    narrow = "Licensed under\nthe Apache\nLicense,\nVersion 2.0"
    apart = "Licensed under\n\nthe Apache\n\nLicense,\n\nVersion 2.0"
    lesser = header.replace("program", "library").replace("GNU General", "GNU Lesser General")
    docs = [*texts, f"w1 w2\n\n{header}\n\nw3", f"{header}\n{header}", narrow, apart, lesser]
    got = sorted((r.doc_id - len(texts), r.paragraph, r.family) for r in licence_scan.find_licences(frame(spark, docs)).collect())
    # The last three lines of the narrow notice hold enough of the template without the first.
    assert got == [(0, 2, "gpl"), (1, 0, "gpl"), (1, 4, "gpl"), (2, 1, "apache"), (4, 0, "lgpl")]


def test_licence_classifier_sees_every_plain_line(spark, monkeypatch):
    """All lines without a notice train or calibrate the classifier, however many there are."""
    seen = []
    train, predict = licence_scan._model, licence_scan._predicted
    monkeypatch.setattr(licence_scan, "_model", lambda rows: seen.append(rows.where("label = 0").count()) or train(rows))
    monkeypatch.setattr(licence_scan, "_predicted", lambda model, rows: seen.append(rows.count()) or predict(model, rows))
    docs = ["\n".join(f"w{k} w{n}" for n in range(400)) for k in range(20)]
    found = licence_scan.find_licences(frame(spark, [*docs, "Released under the MIT License"]))
    assert [(r.doc_id, r.family) for r in found.collect()] == [(20, "mit")]
    assert seen[0] + seen[1] == 20 * 400 and min(seen[:2]) > 3000


def test_pattern_spans_and_tagger():
    # Invented addresses and numbers.
    text = "é a.b@mail.example.com, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 +1 (836) 555-9331"
    found = [(pii_tagger.KINDS[kind], text[a:b]) for a, kind, b in pii_tagger.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (836) 555-9331")]
    draw = random.Random(8)
    number = lambda: f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    lines = [f"{words(draw, 8)} +1 {number()} {words(draw, 8)}" for _ in range(150)]
    tagger = pii_tagger.Tagger().train(*pii_tagger.training_windows(lines), steps=120)
    new = [f"{words(draw, 8)} 1 {number()} {words(draw, 8)}" for _ in range(40)]
    hits = pii_tagger.tagged_spans(tagger, new, [[] for _ in new])
    assert sum(bool(h) for h in hits) >= 30
    assert pii_tagger.tagged_spans(tagger, ["", "no data"], [[], []]) == [[], []]


def test_quality_models_on_held_out_rows(spark):
    draw = random.Random(2)
    good = [words(draw, 80, 3000) for _ in range(200)]
    bad = [" ".join(w + "###" for w in words(draw, 80, 3000).split()) for _ in range(200)]
    stats = text_statistics(frame(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""])).cache()
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(300)], "doc_id long, quality int")
    model = quality_classifier.fit_quality(stats, labels)
    scored = stats.where("doc_id >= 300").withColumn("score", quality_classifier.score_statistics(model)("shape")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 0) for r in scored if r.doc_id < 400)
    assert all(0 <= r.score <= 1 for r in scored)
    judged = quality_forest.judge(stats, quality_forest.fit_forest(stats, labels)).where("doc_id >= 300").collect()
    assert sum(r.kept == (r.doc_id % 2 == 0) for r in judged if r.doc_id < 400) >= 97


def test_without_good_labels_only_the_fixed_rules_reject(spark):
    draw = random.Random(6)
    stats = text_statistics(frame(spark, [words(draw, 80, 3000), words(draw, 90, 3000), "too short"])).cache()
    labels = spark.createDataFrame([(0, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        judged = quality_forest.judge(stats, quality_forest.fit_forest(stats, known)).collect()
        assert {r.doc_id: r.kept for r in judged} == {0: True, 1: True, 2: False}


def test_samples_are_never_rounded_to_nothing(spark):
    rows = spark.range(20_000_000)
    assert 1 <= rows.where(sampled(50_000, 100_000_000_000, "id")).count() <= 30
    assert rows.limit(1000).where(sampled(5, 5, "id")).count() == 1000


def test_key_ranges_are_as_many_as_asked_for(spark):
    draw = random.Random(9)
    docs = frame(spark, [words(draw, 200, 5000) for _ in range(1000)]).selectExpr("doc_id AS key", "text")
    assert len(suffix_dedup.range_limits(docs, 1000, 300)) == 299
    assert suffix_dedup.range_limits(docs, 1000, 1) == suffix_dedup.range_limits(docs.limit(0), 0, 5) == []


def test_personal_data_deep_in_a_long_line_teaches_the_tagger(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(pii_tagger, "training_windows", lambda lines: seen.extend(lines) or (np.empty((0, 64), int),) * 2)
    pii_tagger.fit_tagger(frame(spark, ["word " * 3000 + "a.b@mail.example.com", "no data", None]))  # an invented address
    assert [line.endswith("a.b@mail.example.com") for line in seen] == [True]


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    assert jaccard_join.near_duplicates(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert text_statistics(none).count() == 0
    assert sum(1 for _ in pii_tagger._spans_of(pa.array([], pa.string()), pii_tagger.Tagger())) == 0
