"""shelfwise: DataFrame operators for ranked product catalogues on Apache Spark.

The package turns stored bestseller list pages or catalogue CSV files into a typed
catalogue, answers dashboard questions about it (rankings, price and discount
distributions, publisher statistics), and answers whole tables of book requests
by condition search, cosine search and a keyword fallback, producing ranked hits
and prompts ready for a language model.

Every operator takes and returns DataFrames and chains with ``DataFrame.transform``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
