"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result directly from the stored tables, registered
as views under their table names. They are independent, plain-SQL restatements used
to test the Spark jobs; none of them is executed by the library itself.
"""

from __future__ import annotations

# The typed catalogue of book_listings in plain SQL (everything except the NFKC keys).
CATALOG_CTE = r"""
catalog AS (
  SELECT *,
    CASE WHEN list_price > 0 THEN
      sign(list_price - sale_price) * ((2000 * abs(list_price - sale_price) + list_price) // (2 * list_price))
    ELSE 0 END AS _tenths
  FROM (
    SELECT listing_id, crawl_id, coalesce(rank, 0) AS rank, goods_no, title,
      nullif(subtitle, '') AS subtitle, nullif(author, '') AS author,
      nullif(publisher, '') AS publisher, nullif(pub_date, '') AS pub_date,
      coalesce(try_cast(nullif(regexp_replace(sale_price, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS sale_price,
      coalesce(try_cast(nullif(regexp_replace(list_price, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS list_price,
      coalesce(try_cast(nullif(regexp_replace(points, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS points,
      CASE WHEN regexp_full_match(regexp_replace(sale_index, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN coalesce(try_cast(regexp_extract(regexp_replace(sale_index, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+', 0) AS BIGINT), 0)
           ELSE 0 END AS sale_index,
      coalesce(try_cast(nullif(regexp_extract(rating, '[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE), 0.0) AS rating,
      coalesce(try_cast(nullif(regexp_replace(review_count, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS review_count,
      CASE WHEN regexp_full_match(goods_no, '[+-]?[0-9]+') AND try_cast(goods_no AS BIGINT) IS NOT NULL
           THEN 'https://shop.example.test/goods/' || CAST(CAST(goods_no AS BIGINT) AS VARCHAR)
           ELSE '' END AS link,
      try_cast(nullif(regexp_extract(nullif(pub_date, ''), '([0-9]{4})', 1), '') AS INTEGER) AS pub_year,
      try_cast(nullif(regexp_extract(nullif(pub_date, ''), '([0-9]{4})년\s*([0-9]{1,2})월', 2), '') AS INTEGER) AS pub_month,
      CASE WHEN regexp_extract(nullif(pub_date, ''), '([0-9]{4})년\s*([0-9]{1,2})월', 1) <> ''
           THEN regexp_extract(pub_date, '([0-9]{4})년\s*([0-9]{1,2})월', 1) || '-'
                || lpad(regexp_extract(pub_date, '([0-9]{4})년\s*([0-9]{1,2})월', 2), 2, '0')
      END AS pub_ym
    FROM book_listings
  )
),
cat AS (
  SELECT *, _tenths / 10.0 AS discount_pct,
         CAST(sign(_tenths) * (abs(_tenths) // 10) AS INTEGER) AS discount_int
  FROM catalog
)
"""


def _with(sql: str) -> str:
    return "WITH " + CATALOG_CTE.strip() + ",\n" + sql.strip()


OVERVIEW_METRICS = _with("""
q AS (SELECT count(*) AS n_books, avg(sale_price) AS avg_sale_price, avg(discount_int) AS avg_discount,
             count(DISTINCT publisher) AS n_publishers FROM cat)
SELECT * FROM q
""")

DATASET_SUMMARY = _with("""
q AS (SELECT count(*) AS n_books, count(DISTINCT publisher) AS n_publishers,
             min(sale_price) AS min_sale_price, max(sale_price) AS max_sale_price,
             min(pub_date COLLATE "C") AS min_pub_date, max(pub_date COLLATE "C") AS max_pub_date FROM cat)
SELECT * FROM q
""")

FILTER_BOUNDS = _with("""
q AS (SELECT max(sale_price) AS max_sale_price, min(pub_year) AS min_pub_year,
             max(pub_year) AS max_pub_year, max(rank) AS max_rank FROM cat)
SELECT * FROM q
""")

DISTINCT_PUBLISHERS = _with("""
p AS (SELECT DISTINCT publisher FROM cat WHERE publisher IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY publisher COLLATE "C") AS INTEGER) AS position, publisher FROM p
""")


def _top(key: str, n: int) -> str:
    return f"""
c AS (SELECT {key}, count(*) AS n_books FROM cat WHERE {key} IS NOT NULL GROUP BY {key}),
t AS (SELECT *, row_number() OVER (ORDER BY n_books DESC, {key} COLLATE "C") AS rn FROM c)
SELECT CAST(rn AS INTEGER) AS position, {key}, n_books FROM t WHERE rn <= {n}
"""


TOP_PUBLISHERS = _with(_top("publisher", 15))
TOP_AUTHORS = _with(_top("author", 20))

PUBLISHER_AVG_PRICE = _with("""
c AS (SELECT publisher, count(*) AS n_books, avg(sale_price) AS avg_sale_price
      FROM cat WHERE publisher IS NOT NULL GROUP BY publisher),
t AS (SELECT * FROM c ORDER BY n_books DESC, publisher COLLATE "C" LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY avg_sale_price, publisher COLLATE "C") AS INTEGER) AS position,
       publisher, n_books, avg_sale_price FROM t
""")

TOP100_PUBLISHER_PRICES = _with("""
c AS (SELECT publisher, count(*) AS n_books, round(avg(sale_price), 4) AS avg_sale_price
      FROM cat WHERE rank BETWEEN 1 AND 100 AND publisher IS NOT NULL GROUP BY publisher),
t AS (SELECT * FROM c ORDER BY n_books DESC, publisher COLLATE "C" LIMIT 15)
SELECT publisher, n_books, avg_sale_price,
       CAST(row_number() OVER (ORDER BY avg_sale_price, publisher COLLATE "C") AS INTEGER) AS position FROM t
""")

PUBLICATION_TREND = _with("""
q AS (SELECT pub_ym, count(*) AS n_books FROM cat WHERE pub_ym IS NOT NULL GROUP BY pub_ym)
SELECT * FROM q
""")

_WIDTHS = "[" + ", ".join(str(m * 10 ** e) for e in range(19) for m in (1, 2, 5)) + "]"


def _width(lo: str, hi: str, bins: int) -> str:
    return (f"(SELECT min(w) FROM (SELECT unnest(CAST({_WIDTHS} AS BIGINT[])) AS w) "
            f"WHERE floor({hi} / w) - floor({lo} / w) + 1 <= {bins})")


PRICE_HISTOGRAM = _with(f"""
s AS (SELECT least(min(sale_price), min(list_price)) AS lo, greatest(max(sale_price), max(list_price)) AS hi FROM cat),
w AS (SELECT {_width('lo', 'hi', 40)} AS w FROM s),
v AS (SELECT 'sale_price' AS series, sale_price AS v FROM cat UNION ALL SELECT 'list_price', list_price FROM cat)
SELECT series, CAST(floor(v / w) * w AS BIGINT) AS bin_start, CAST(floor(v / w) * w + w AS BIGINT) AS bin_end,
       count(*) AS n_books
FROM v, w GROUP BY ALL
""")

DISCOUNT_HISTOGRAM = _with(f"""
s AS (SELECT min(discount_int) AS lo, max(discount_int) AS hi FROM cat),
w AS (SELECT {_width('lo', 'hi', 20)} AS w FROM s)
SELECT CAST(floor(discount_int / w) * w AS INTEGER) AS bin_start,
       CAST(floor(discount_int / w) * w + w AS INTEGER) AS bin_end, count(*) AS n_books
FROM cat, w GROUP BY ALL
""")

DISCOUNT_BANDS = _with("""
b AS (SELECT * FROM (VALUES (1, '~5%', 0, 5), (2, '6~10%', 5, 10), (3, '11~15%', 10, 15),
      (4, '16~20%', 15, 20), (5, '21~30%', 20, 30), (6, '30%+', 30, 100)) AS t(band_no, band, lo, hi))
SELECT CAST(b.band_no AS INTEGER) AS band_no, b.band, count(c.title) AS n_books, avg(c.sale_price) AS avg_sale_price
FROM b LEFT JOIN cat c ON c.discount_int > b.lo AND c.discount_int <= b.hi
GROUP BY b.band_no, b.band
""")

PRICE_BOX_STATS = _with("""
c AS (SELECT publisher, count(*) AS n_books FROM cat WHERE publisher IS NOT NULL GROUP BY publisher),
t AS (SELECT publisher FROM c ORDER BY n_books DESC, publisher COLLATE "C" LIMIT 10),
r AS (SELECT publisher, sale_price FROM cat WHERE publisher IN (SELECT publisher FROM t)),
q AS (SELECT publisher, count(*) AS n_books,
             quantile_cont(sale_price, 0.25) AS q1, quantile_cont(sale_price, 0.5) AS median,
             quantile_cont(sale_price, 0.75) AS q3 FROM r GROUP BY publisher),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.publisher, f.n_books, f.q1, f.median, f.q3,
       min(r.sale_price) FILTER (WHERE r.sale_price >= f.lf) AS lower_whisker,
       max(r.sale_price) FILTER (WHERE r.sale_price <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE r.sale_price < f.lf OR r.sale_price > f.uf) AS n_outliers
FROM f JOIN r USING (publisher)
GROUP BY f.publisher, f.n_books, f.q1, f.median, f.q3
""")

ROWS_OF_TOP_PUBLISHERS = _with("""
c AS (SELECT publisher, count(*) AS n_books FROM cat WHERE publisher IS NOT NULL GROUP BY publisher),
t AS (SELECT publisher FROM c ORDER BY n_books DESC, publisher COLLATE "C" LIMIT 15)
SELECT listing_id, publisher, sale_price FROM cat WHERE publisher IN (SELECT publisher FROM t)
""")

SHELF_CRAWL_SUMMARY = _with("""
j AS (SELECT c.*, r.category_id, r.started_at, r.finished_at, s.name_ko
      FROM cat c JOIN crawl_runs r USING (crawl_id) JOIN shelf_categories s USING (category_id))
SELECT category_id, CAST(started_at AS DATE) AS crawl_day, name_ko,
       count(DISTINCT crawl_id) AS n_crawls, count(*) AS n_books, avg(sale_price) AS avg_sale_price,
       count(DISTINCT CASE WHEN finished_at IS NULL THEN crawl_id END) AS n_unfinished
FROM j GROUP BY ALL
""")

CLEAN_INT = _with("""
q AS (SELECT listing_id, sale_price AS value_text,
      coalesce(try_cast(nullif(regexp_replace(sale_price, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS value
      FROM book_listings)
SELECT * FROM q
""")

CLEAN_FLOAT = _with("""
q AS (SELECT listing_id, rating AS value_text,
      coalesce(try_cast(nullif(regexp_extract(rating, '[0-9]+(\\.[0-9]+)?', 0), '') AS DOUBLE), 0.0) AS value
      FROM book_listings)
SELECT * FROM q
""")

COERCE_NUMERIC = _with("""
q AS (SELECT b.listing_id, b.sale_index AS value_text, c.sale_index AS value
      FROM book_listings b JOIN cat c USING (listing_id))
SELECT * FROM q
""")

PRODUCT_LINK = _with("""
q AS (SELECT listing_id, goods_no, link FROM cat)
SELECT * FROM q
""")

DISCOUNT_RATE = _with("""
q AS (SELECT listing_id, list_price, sale_price, discount_pct, discount_int FROM cat)
SELECT * FROM q
""")

PUBLICATION_PARTS = _with("""
q AS (SELECT b.listing_id, b.pub_date, c.pub_year, c.pub_month, c.pub_ym
      FROM book_listings b JOIN cat c USING (listing_id))
SELECT * FROM q
""")

RANK_RANGE = _with("""
q AS (SELECT listing_id, rank FROM cat WHERE rank BETWEEN 1 AND 50)
SELECT * FROM q
""")

RANKING_TABLE = _with("""
q AS (SELECT listing_id, rank, title, author, publisher, pub_date, sale_price, list_price, discount_pct
      FROM cat WHERE rank BETWEEN 1 AND 50)
SELECT CAST(row_number() OVER (ORDER BY listing_id) AS INTEGER) AS position, * FROM q
""")

PRICE_VS_RANK = _with("""
q AS (SELECT listing_id, sale_price, rank, discount_int, title, author, publisher
      FROM cat ORDER BY listing_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY listing_id) AS INTEGER) AS position, * FROM q
""")

ADVANCED_SEARCH = _with("""
b AS (SELECT max(sale_price) AS hp, min(pub_year) AS ly, max(pub_year) AS hy FROM cat)
SELECT listing_id, sale_price, discount_int, pub_year, publisher
FROM cat, b
WHERE sale_price BETWEEN 0 AND hp AND discount_int >= 0 AND pub_year IS NOT NULL
  AND pub_year BETWEEN ly AND hy
""")

INDEX_STATUS = _with("""
i AS (SELECT count(*) AS n_records, count(*) FILTER (WHERE contains(document, chr(65533))) AS n_damaged
      FROM vector_index),
c AS (SELECT count(*) AS n_catalog FROM book_listings)
SELECT n_records, n_damaged, n_catalog,
       CASE WHEN n_damaged > 0 THEN 'rebuild'
            WHEN n_records >= n_catalog AND n_records > 0 THEN 'keep' ELSE 'load' END AS action
FROM i, c
""")

_USABLE = ("{v} IS NOT NULL AND len({v}) = 64 AND list_count({v}) = 64 "
           "AND list_sum(list_transform({v}, lambda x: CAST(x AS DOUBLE) * x)) > 0")

COSINE_TOP_K = f"""
WITH q AS (SELECT request_id, CAST(embedding AS DOUBLE[]) AS e FROM request_vectors
           WHERE {_USABLE.format(v='embedding')}),
r AS (SELECT id, listing_id, CAST(embedding AS DOUBLE[]) AS e, meta FROM vector_index
      WHERE {_USABLE.format(v='embedding')}),
s AS (SELECT q.request_id, r.id, r.listing_id, r.meta,
             list_dot_product(q.e, r.e) / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(r.e, r.e))) AS similarity
      FROM q, r),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, listing_id) AS rn FROM s)
SELECT request_id, CAST(rn AS INTEGER) AS position, id, listing_id, similarity,
       meta.title AS title, meta.author AS author, meta.publisher AS publisher, meta.pub_date AS pub_date,
       meta.sale_price AS sale_price, meta.list_price AS list_price, meta.discount_int AS discount_int,
       meta.rank AS rank, meta.link AS link
FROM k WHERE rn <= 5
"""

SIMILARITY_FLOOR = f"""
WITH t AS ({COSINE_TOP_K})
SELECT request_id, position, listing_id, similarity FROM t WHERE similarity >= 0.20
"""

STRIP_STOPWORDS = r"""
WITH s AS (
  SELECT request_id, question,
    regexp_replace(
      replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
        question, '도서', ''), '서적', ''), '추천', ''), '알려줘', ''), '해줘', ''), '보여줘', ''),
        '있어', ''), '관련', ''), '질문', ''), '해달라고', ''), '보여', ''), '책', ''),
      '^\s+|\s+$', '', 'g') AS c
  FROM chat_requests)
SELECT request_id, CASE WHEN c = '' THEN question ELSE c END AS clean_question FROM s
"""

FALLBACK_CONDITIONS = r"""
WITH t AS (
  SELECT request_id, question,
    list_filter(regexp_extract_all(question, '[가-힣a-zA-Z0-9]+'),
                lambda x: length(x) > 1 AND NOT list_contains(['추천', '도서', '검색', '관련', '책', '있어', '보여줘',
                  '알려줘', '배우기', '공부', '질문', '해달라고', '해줘', '보여'], x)) AS toks
  FROM chat_requests)
SELECT request_id, toks[1] AS keyword,
       CASE WHEN contains(question, '인기') OR contains(question, '베스트') THEN 'sale_index' END AS sort_by,
       'desc' AS sort_order
FROM t
"""

ORACLES: dict[str, str] = {
    "overview_metrics": OVERVIEW_METRICS,
    "dataset_summary": DATASET_SUMMARY,
    "filter_bounds": FILTER_BOUNDS,
    "distinct_publishers": DISTINCT_PUBLISHERS,
    "top_publishers": TOP_PUBLISHERS,
    "top_authors": TOP_AUTHORS,
    "publisher_avg_price": PUBLISHER_AVG_PRICE,
    "top100_publisher_prices": TOP100_PUBLISHER_PRICES,
    "publication_trend": PUBLICATION_TREND,
    "price_histogram": PRICE_HISTOGRAM,
    "discount_histogram": DISCOUNT_HISTOGRAM,
    "discount_bands": DISCOUNT_BANDS,
    "price_box_stats": PRICE_BOX_STATS,
    "rows_of_top_publishers": ROWS_OF_TOP_PUBLISHERS,
    "shelf_crawl_summary": SHELF_CRAWL_SUMMARY,
    "clean_int": CLEAN_INT,
    "clean_float": CLEAN_FLOAT,
    "coerce_numeric": COERCE_NUMERIC,
    "product_link": PRODUCT_LINK,
    "discount_rate": DISCOUNT_RATE,
    "publication_parts": PUBLICATION_PARTS,
    "index_status": INDEX_STATUS,
    "cosine_top_k": COSINE_TOP_K,
    "similarity_floor": SIMILARITY_FLOOR,
    "strip_stopwords": STRIP_STOPWORDS,
    "fallback_conditions": FALLBACK_CONDITIONS,
}

BESTSELLER_MOVEMENT = _with("""
f AS (SELECT crawl_id, goods_no, arg_min(rank, listing_id) AS rank, arg_min(sale_price, listing_id) AS sale_price
      FROM cat GROUP BY crawl_id, goods_no),
c AS (SELECT crawl_id, category_id,
             CAST(row_number() OVER (PARTITION BY category_id ORDER BY started_at, crawl_id) AS INTEGER) AS crawl_no
      FROM crawl_runs WHERE crawl_id IN (SELECT crawl_id FROM f)),
cur AS (SELECT f.*, c.category_id, c.crawl_no FROM f JOIN c USING (crawl_id))
SELECT a.category_id, a.crawl_id, a.crawl_no, a.goods_no, a.rank, b.rank AS prev_rank,
       b.rank - a.rank AS rank_change, a.sale_price, b.sale_price AS prev_sale_price,
       a.sale_price - b.sale_price AS price_change
FROM cur a LEFT JOIN cur b
  ON a.category_id = b.category_id AND a.goods_no = b.goods_no AND a.crawl_no = b.crawl_no + 1
""")

ORACLES["bestseller_movement"] = BESTSELLER_MOVEMENT

OVERVIEW_PAGE = OVERVIEW_METRICS
PRICE_ANALYSIS_PAGE = DISCOUNT_BANDS

PUBLISHER_ANALYSIS_PAGE = _with("""
c AS (SELECT publisher, count(*) AS n_books, avg(sale_price) AS avg_sale_price
      FROM cat WHERE publisher IS NOT NULL GROUP BY publisher),
t AS (SELECT *, row_number() OVER (ORDER BY n_books DESC, publisher COLLATE "C") AS rn FROM c),
top AS (SELECT * FROM t WHERE rn <= 15),
r AS (SELECT publisher, sale_price FROM cat WHERE publisher IN (SELECT publisher FROM top)),
q AS (SELECT publisher, quantile_cont(sale_price, 0.25) AS q1, quantile_cont(sale_price, 0.5) AS median,
             quantile_cont(sale_price, 0.75) AS q3 FROM r GROUP BY publisher),
o AS (SELECT q.publisher, count(*) FILTER (WHERE r.sale_price < q.q1 - 1.5 * (q.q3 - q.q1)
                                          OR r.sale_price > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
      FROM q JOIN r USING (publisher) GROUP BY q.publisher)
SELECT CAST(top.rn AS INTEGER) AS position, top.publisher, top.n_books, top.avg_sale_price,
       q.q1, q.median, q.q3, o.n_outliers
FROM top JOIN q USING (publisher) JOIN o USING (publisher)
""")

_VECTORS = "v AS (SELECT listing_id, any_value(embedding) AS embedding FROM book_vectors GROUP BY listing_id)"

ATTACH_VECTORS = _with(f"""
{_VECTORS}
SELECT c.listing_id, c.title, v.embedding, CAST(len(v.embedding) AS INTEGER) AS dim
FROM cat c JOIN v USING (listing_id)
""")

_RECORDS = f"""
{_VECTORS},
rec AS (
  SELECT 'book_' || CAST(c.listing_id AS VARCHAR) AS id, c.listing_id, coalesce(c.title, '') AS document,
         v.embedding,
         struct_pack(title := coalesce(c.title, ''), author := coalesce(c.author, ''),
                     publisher := coalesce(c.publisher, ''), pub_date := coalesce(c.pub_date, ''),
                     sale_price := c.sale_price, list_price := c.list_price,
                     discount_int := c.discount_int, rank := c.rank, link := c.link) AS meta
  FROM cat c JOIN v USING (listing_id)
  WHERE v.embedding IS NOT NULL AND len(v.embedding) = 64 AND list_count(v.embedding) = 64)
"""

INDEX_RECORDS = _with(_RECORDS + "SELECT * FROM rec")

_UPSERTED = """
merged AS (
  SELECT id, listing_id, document, embedding FROM vector_index WHERE id NOT IN (SELECT id FROM rec)
  UNION ALL SELECT id, listing_id, document, embedding FROM rec)
"""

BUILD_VECTOR_INDEX = _with(_RECORDS + "," + _UPSERTED + """,
s AS (SELECT count(*) FILTER (WHERE contains(document, chr(65533))) AS damaged, count(*) AS n
      FROM vector_index),
k AS (SELECT (SELECT damaged FROM s) = 0 AND (SELECT n FROM s) >= (SELECT count(*) FROM cat)
             AND (SELECT n FROM s) > 0 AS keep)
SELECT id, listing_id, document, embedding FROM vector_index WHERE (SELECT keep FROM k)
UNION ALL
SELECT * FROM merged WHERE NOT (SELECT keep FROM k)
""")

INCREMENTAL_INDEX_UPSERT = _with(_RECORDS + "," + _UPSERTED + """
SELECT id, listing_id, document FROM merged
""")

WRITE_CATALOG_CSV = _with("""
q AS (SELECT crawl_id, CAST(row_number() OVER (PARTITION BY crawl_id ORDER BY rank, listing_id) AS INTEGER)
             AS position, listing_id, rank FROM cat)
SELECT * FROM q
""")

EXPORT_RANK_SLICE = _with("""
q AS (SELECT listing_id, rank, goods_no, title, publisher, sale_price, list_price, discount_pct,
             discount_int, pub_ym, link FROM cat WHERE rank BETWEEN 1 AND 50)
SELECT CAST(row_number() OVER (ORDER BY listing_id) AS INTEGER) AS position, * FROM q
""")

STREAM_CATALOG_APPEND = _with("""
q AS (SELECT listing_id, crawl_id, rank, sale_price, list_price, discount_int, sale_index, pub_ym FROM cat)
SELECT * FROM q
""")

ORACLES.update({
    "overview_page": OVERVIEW_PAGE,
    "price_analysis_page": PRICE_ANALYSIS_PAGE,
    "publisher_analysis_page": PUBLISHER_ANALYSIS_PAGE,
    "attach_vectors": ATTACH_VECTORS,
    "index_records": INDEX_RECORDS,
    "build_vector_index": BUILD_VECTOR_INDEX,
    "write_catalog_csv": WRITE_CATALOG_CSV,
    "export_rank_slice": EXPORT_RANK_SLICE,
})

# Reply decoding in SQL. DuckDB's JSON validation is more lenient than the job's strict
# parser in three ways the stored replies never exercise (NaN, trailing commas and
# repeated keys); every other rule is stated exactly.
_DECODED = r"""
s AS (SELECT request_id, regexp_replace(model_reply, '^\s+|\s+$', '', 'g') AS t FROM chat_requests),
l AS (SELECT request_id, t, CASE WHEN starts_with(t, '```') THEN string_split(t, chr(10))[2:] END AS body
      FROM s),
c AS (SELECT request_id,
        CASE WHEN t IS NULL THEN NULL
             WHEN NOT starts_with(t, '```') THEN t
             WHEN len(body) = 0 THEN NULL
             WHEN starts_with(body[-1], '```')
               THEN regexp_replace(array_to_string(body[:-2], chr(10)), '^\s+|\s+$', '', 'g')
             ELSE regexp_replace(array_to_string(body, chr(10)), '^\s+|\s+$', '', 'g') END AS content
      FROM l),
j AS (SELECT request_id, CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END AS j
      FROM c),
k AS (SELECT request_id, j,
        j IS NOT NULL
        AND coalesce(json_type(j, '$.min_price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(j, '$.max_price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(j, '$.min_sale_index'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(j, '$.max_sale_index'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(j, '$.sort_by'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(j, '$.sort_order'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(j, '$.keywords'), 'NULL') IN ('NULL', 'VARCHAR') AS ok
      FROM j),
d AS (SELECT request_id, coalesce(ok, false) AS parse_ok,
        CASE WHEN ok THEN CAST(json_extract_string(j, '$.min_price') AS BIGINT) END AS min_price,
        CASE WHEN ok THEN CAST(json_extract_string(j, '$.max_price') AS BIGINT) END AS max_price,
        CASE WHEN ok THEN CAST(json_extract_string(j, '$.min_sale_index') AS BIGINT) END AS min_sale_index,
        CASE WHEN ok THEN CAST(json_extract_string(j, '$.max_sale_index') AS BIGINT) END AS max_sale_index,
        CASE WHEN ok THEN json_extract_string(j, '$.sort_by') END AS sort_by,
        CASE WHEN ok THEN json_extract_string(j, '$.sort_order') END AS sort_order,
        CASE WHEN ok THEN json_extract_string(j, '$.keywords') END AS keywords
      FROM k),
r AS (SELECT *, CASE WHEN coalesce(min_price, max_price, min_sale_index, max_sale_index) IS NOT NULL
                     THEN 'numeric' ELSE 'vector' END AS route FROM d)
"""

DECODE_CONDITIONS = "WITH " + _DECODED.strip() + """
SELECT request_id, parse_ok, min_price, max_price, min_sale_index, max_sale_index, sort_by, sort_order, keywords
FROM r
"""

ROUTE_REQUESTS = "WITH " + _DECODED.strip() + "\nSELECT request_id, route FROM r\n"

DESCRIBE_FILTERS = "WITH " + _DECODED.strip() + r"""
SELECT request_id, concat_ws(', ',
  CASE WHEN min_price IS NOT NULL AND max_price IS NOT NULL
         THEN '가격: ' || format('{:,}', min_price) || '원 ~ ' || format('{:,}', max_price) || '원'
       WHEN min_price IS NOT NULL THEN '가격: ' || format('{:,}', min_price) || '원 이상'
       WHEN max_price IS NOT NULL THEN '가격: ' || format('{:,}', max_price) || '원 이하' END,
  CASE WHEN min_sale_index IS NOT NULL AND max_sale_index IS NOT NULL
         THEN '판매지수: ' || format('{:,}', min_sale_index) || ' ~ ' || format('{:,}', max_sale_index)
       WHEN min_sale_index IS NOT NULL THEN '판매지수: ' || format('{:,}', min_sale_index) || ' 이상'
       WHEN max_sale_index IS NOT NULL THEN '판매지수: ' || format('{:,}', max_sale_index) || ' 이하' END,
  CASE WHEN sort_by IS NOT NULL THEN '정렬: '
         || CASE sort_by WHEN 'price' THEN '가격순' WHEN 'sale_index' THEN '판매지수순'
                         WHEN 'rank' THEN '순위순' ELSE sort_by END
         || ' ' || CASE sort_order WHEN 'asc' THEN '오름차순' WHEN 'desc' THEN '내림차순' ELSE '' END END,
  CASE WHEN length(keywords) > 0 THEN '키워드: ''' || keywords || '''' END) AS summary
FROM r WHERE route = 'numeric'
"""

ORACLES.update({
    "decode_conditions": DECODE_CONDITIONS,
    "route_requests": ROUTE_REQUESTS,
    "describe_filters": DESCRIBE_FILTERS,
})

PUBLISHER_NAME_VARIANTS = _with(r"""
s AS (SELECT regexp_replace(regexp_replace(publisher, '^\s+|\s+$', '', 'g'), '^\(주\)\s*', '') AS name,
             publisher, count(*) AS n
      FROM cat WHERE publisher IS NOT NULL GROUP BY ALL)
SELECT name, count(*) AS n_spellings, sum(n) AS n_books,
       list(struct_pack(publisher := publisher, n_books := n) ORDER BY publisher COLLATE "C", n) AS spellings
FROM s GROUP BY name HAVING count(*) > 1
""")

ORACLES["publisher_name_variants"] = PUBLISHER_NAME_VARIANTS

#: A stay ends where the shelf's next day lacks the product.
ORACLES["shelf_stays"] = """
WITH s AS (SELECT category_id, goods_no, CAST(captured_at AS DATE) AS day, min(rank) FILTER (rank > 0) AS best
           FROM shelf_snapshots GROUP BY ALL),
d AS (SELECT category_id, day, lag(day) OVER (PARTITION BY category_id ORDER BY day) AS before,
             max(day) OVER (PARTITION BY category_id) AS latest
      FROM (SELECT DISTINCT category_id, day FROM s)),
b AS (SELECT s.*, d.latest, CASE WHEN p.day IS NULL THEN 1 ELSE 0 END AS starts
      FROM s JOIN d USING (category_id, day)
      LEFT JOIN s p ON p.category_id = s.category_id AND p.goods_no = s.goods_no AND p.day = d.before),
g AS (SELECT *, sum(starts) OVER (PARTITION BY category_id, goods_no ORDER BY day) AS stay FROM b)
SELECT category_id, goods_no, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       min(best) AS best_rank, max(day) = max(latest) AS ongoing
FROM g GROUP BY category_id, goods_no, stay
"""

#: Text, numbers and vectors are compared as they stand; missing values equal each other.
ORACLES["sync_vector_index"] = _with(_RECORDS + """
SELECT coalesce(rec.id, old.id) AS id, coalesce(rec.listing_id, old.listing_id) AS listing_id,
       CASE WHEN old.id IS NULL THEN 'add'
            WHEN rec.id IS NOT NULL AND (rec.document IS DISTINCT FROM old.document
                 OR rec.embedding IS DISTINCT FROM old.embedding OR rec.meta IS DISTINCT FROM old.meta) THEN 'update'
            WHEN rec.id IS NULL AND old.id NOT IN (SELECT 'book_' || listing_id FROM book_listings) THEN 'remove'
            ELSE 'keep' END AS action
FROM rec FULL JOIN vector_index old ON rec.id = old.id
""")
