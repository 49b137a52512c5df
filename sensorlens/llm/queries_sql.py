"""DuckDB SQL equivalents of the corpus queries, limited to the columns that can be expressed in SQL."""

EMBEDDING_NEAR_DEDUP = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.row_id, b.row_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.row_id <> b.row_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT row_id, vec_id FROM numbered
    UNION
    SELECT links.other, reached.vec_id FROM reached JOIN links USING (row_id)
), components AS (
    SELECT row_id, min(vec_id) AS component_id FROM reached GROUP BY row_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.row_id = numbered.row_id) AS n_links, component_id,
       coalesce(vec_id = component_id, false) AS kept
FROM numbered JOIN components USING (row_id)
"""

BASE_QUALITY_COUNTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated AS (
    SELECT row_id, start
    FROM (SELECT row_id, unnest(range(1, len(words) - 6)) AS start,
                 unnest(list_transform(range(1, len(words) - 6), lambda i: words[i:i + 7])) AS eight FROM texts)
    QUALIFY count(*) OVER (PARTITION BY row_id, eight) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n_covered
    FROM (SELECT row_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_id)
"""

URL_RULE_MATCHES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule
FROM parsed
"""
