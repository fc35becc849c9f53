"""The corpus pipeline, stage by stage and as a whole, on documents made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.session import ship_package

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(draw):
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(draw.randrange(40, 300)))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A data folder: good and bad texts, a copy, a leak, and an invented e-mail address."""
    ship_package(spark)
    draw, folder = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(f"q{k}" for k in range(30))
    texts = [sentence(draw) if k % 2 else " ".join(w + "###" for w in sentence(draw).split()) for k in range(300)]
    texts[1] = f"{sentence(draw)} {item}"
    texts[3] = f"{sentence(draw)} a.b@mail.example.com {sentence(draw)}"
    texts[7] = texts[5]
    rows = [(k, text, "en", "s", len(text)) for k, text in enumerate(texts)] + [(None, f"{item} {sentence(draw)}", None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(20, 300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda k: (k is None, k))


def test_quality_stage_keeps_good_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, tables)
    assert kept.columns == docs.columns and ids(kept) == [*range(1, 300, 2), None]


def test_leaks_go_with_and_without_an_id(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = docs.where("doc_id = 9").selectExpr("CAST(1 AS long) AS doc_id", "text", "lang", "source", "n_chars")  # shares a leak's id
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs.unionByName(clean), tables)
    assert kept.columns == docs.columns and ids(kept) == list(range(300))


def test_personal_data_is_replaced(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id IN (3, 5)")
    before = {r.doc_id: r.text for r in docs.collect()}
    clean = corpus_pipeline.redact_personal_data(spark, docs, tables)
    after = {r.doc_id: r for r in clean.collect()}
    assert clean.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert after[3].text == before[3].replace("a.b@mail.example.com", "[EMAIL]") and after[3].n_chars == len(after[3].text)
    assert after[5].text == before[5]


def test_whole_run_gives_tokens_of_what_is_left(spark, tables):
    tokens = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, tables).collect()}
    assert sorted(tokens) == [k for k in range(3, 300, 2) if k != 7]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id = 5").first().text
    assert tokens[5] == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_stage_takes_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
