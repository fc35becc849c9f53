"""Book-list context, prompts, display strings, strict vector pairing and the encoder."""

import numpy as np
import pytest
from shelfwise.operators import vectors as V
from shelfwise.operators.embedding import HashingEncoder, embed_texts

HIT_SCHEMA = ("request_id long, route string, position int, listing_id long, rank int, title string, "
              "author string, publisher string, pub_date string, sale_price long, list_price long, "
              "discount_int int, link string, sale_index long, similarity double")


def hits(spark):
    # Made-up hits for the test.
    return spark.createDataFrame([
        (1, "numeric", 2, 11, 3, "Two", None, "P", "2024년 03월", 27000, 30000, 10, "L2", 12345, 1.0),
        (1, "numeric", 1, 10, 1, "One", "A", "P", "", 1234567, 1234567, 0, "L1", 0, 1.0),
        (2, "vector", 1, 12, 0, "V", "B", "Q", "2020", 500, 400, -25, "", None, 0.256789),
    ], HIT_SCHEMA)


def test_strict_pairing_fails_on_a_missing_vector(spark):
    cat = spark.createDataFrame([(1, "a"), (2, "b")], "listing_id long, title string")
    vecs = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (9, [2.0])], "listing_id long, embedding array<float>")
    paired = V.attach_vectors(cat, vecs).collect()
    assert [(r.listing_id, r.dim) for r in paired] == [(1, 1)]
    with pytest.raises(ValueError):
        V.attach_vectors(cat, vecs, strict=True)


def test_hashing_encoder(spark):
    enc = HashingEncoder(16)
    a, b, c = enc(["파이썬 입문", "ＰＹＴＨＯＮ", "python"])
    assert np.isclose(np.linalg.norm(a), 1.0) and np.allclose(b, c)
    df = spark.createDataFrame([(1, "파이썬 입문"), (2, None)], "k long, t string")
    got = {r.k: r.embedding for r in embed_texts(df, "t").collect()}
    assert len(got[1]) == 64 and got[2] == [0.0] * 64
