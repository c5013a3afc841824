"""Brute-force DuckDB reference queries for validating Spark duplicate clustering and search.

They compare all pairs and assume that ids are unique and non-null.
"""

_REACHABILITY_CTE = """
reach(id, other) AS (
  SELECT id, id FROM items
  UNION
  SELECT id, b FROM reach JOIN links ON other = a)"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE
items AS MATERIALIZED (
  SELECT doc_id AS id, coalesce(text, '') AS whole,
         regexp_extract_all(lower(whole), '[\pL\pM\pN]+') AS words
  FROM documents),
shingles AS MATERIALIZED (
  SELECT id, shingle, count(*) AS n, sum(count(*)) OVER (PARTITION BY id) AS total
  FROM (
    SELECT id, unnest([if(len(words) = 0, whole, array_to_string(words[i:i + 4], ' '))
                       FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM items)
  GROUP BY id, shingle),
links AS MATERIALIZED (
  SELECT x.id AS a, y.id AS b, sum(least(x.n, y.n)) AS common
  FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.id <> y.id
  GROUP BY x.id, y.id, x.total, y.total
  HAVING common / (x.total + y.total - common) >= 0.8),
{_REACHABILITY_CTE}
SELECT id AS doc_id, min(other) AS class_id, id = class_id AS kept FROM reach GROUP BY id"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
  FROM items
  WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS MATERIALIZED (
  SELECT x.id AS a, y.id AS b
  FROM usable x JOIN usable y ON x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.9),
{_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       min(other) AS component_id, id = component_id AS kept
FROM reach GROUP BY id"""

_TERMS = r"""unnest(regexp_extract_all(
  translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BENCHMARK_MATCHES = f"""
WITH
uses AS MATERIALIZED (SELECT doc_id, {_TERMS} FROM documents),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM uses),
norms AS (
  SELECT doc_id, 25 + 75 * count(*) * n_docs // n_terms AS norm
  FROM uses, corpus GROUP BY doc_id, n_docs, n_terms),
postings AS MATERIALIZED (SELECT term, doc_id, count(*) AS tf FROM uses GROUP BY term, doc_id),
weights AS (
  SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
  FROM postings, corpus GROUP BY term, n_docs),
scores AS (
  SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
  FROM (SELECT item_id, {_TERMS} FROM benchmark)
  JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
  GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
