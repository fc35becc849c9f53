"""Search keys: Unicode compatibility normalisation (NFKC) and full lower-casing.

Spark has no built-in NFKC, so this is one of the few Python steps. It runs as an
Arrow-batched pandas UDF on the executors; Catalyst drops it whenever a plan does not
read the key columns.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normalize_key(text: str | None) -> str:
    """NFKC then full Unicode lower case; None gives ''. Used for parameters too."""
    if text is None:
        return ""
    return unicodedata.normalize("NFKC", text).lower()


@pandas_udf(T.StringType())
def _normalize_series(s: pd.Series) -> pd.Series:
    return s.map(normalize_key, na_action=None).astype(object)


def normalize_text(c: Column | str) -> Column:
    """NFKC-normalised, lower-cased key of a text column; null gives ''."""
    return _normalize_series(F.col(c) if isinstance(c, str) else c)


def search_term(term: str | None) -> str:
    """A search parameter made comparable with the keys: normalised, lower case, stripped."""
    return normalize_key(term).strip()
