"""Text to vectors on the executors, with an encoder loaded once per Python worker.

``embed_texts`` runs any encoder over a text column in Arrow batches. The encoder is
built lazily by a caller-supplied factory the first time a worker needs it and then
reused for every batch, which is how a large pretrained model should be served.

The default factory is a character n-gram hashing encoder: deterministic, dependency
free and useful for lexical similarity, but not a pretrained sentence model; pass a
factory that loads one (for example an ONNX export) where semantic vectors are needed.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

Encoder = Callable[[list[str]], np.ndarray]
EncoderFactory = Callable[[], Encoder]

_ENCODERS: dict[str, Encoder] = {}


class HashingEncoder:
    """Signed character n-gram counts hashed into ``dim`` buckets, L2-normalised."""

    def __init__(self, dim: int = 64, ngrams: tuple[int, ...] = (1, 2, 3), seed: int = 0):
        self.dim, self.ngrams, self.seed = dim, ngrams, seed

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            t = unicodedata.normalize("NFKC", text or "").lower()
            for n in self.ngrams:
                for i in range(max(0, len(t) - n + 1)):
                    h = xxhash.xxh64_intdigest(t[i:i + n], seed=self.seed)
                    out[row, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
            norm = float(np.sqrt((out[row] ** 2).sum()))
            if norm > 0:
                out[row] /= norm
        return out


def hashing_encoder(dim: int = 64) -> EncoderFactory:
    return lambda: HashingEncoder(dim)


def cached_per_worker(cache: dict, factory: Callable[[], object]) -> object:
    """``factory()`` built once per Python worker process and reused by later tasks.

    Each task receives its own unpickled copy of the factory, so the cache is keyed by
    the factory's pickled form rather than by object identity.
    """
    key = hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()
    made = cache.get(key)
    if made is None:
        made = cache[key] = factory()
    return made


def _encoder(factory: EncoderFactory) -> Encoder:
    return cached_per_worker(_ENCODERS, factory)


def embed_column(text: Column | str, factory: EncoderFactory | None = None) -> Column:
    """A vector column computed from ``text`` by the factory's encoder (null text gives '')."""
    make = factory or hashing_encoder(64)

    @pandas_udf(T.ArrayType(T.FloatType()))
    def encode(s: pd.Series) -> pd.Series:
        vecs = _encoder(make)(s.fillna("").tolist())
        return pd.Series(list(vecs))

    return encode(F.col(text) if isinstance(text, str) else text)


def embed_texts(df: DataFrame, text: str, out: str = "embedding",
                factory: EncoderFactory | None = None) -> DataFrame:
    """``df`` with ``out`` holding the encoder's vector of ``text``."""
    return df.withColumn(out, embed_column(text, factory))
