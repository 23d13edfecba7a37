"""DuckDB reference implementations of :mod:`daymark.llm.queries`, where expressible in SQL.

These queries compare all pairs and materialize every window, so they only suit small tables.
"""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_WORDS = _WORDS.format(_LOWERED.format("text"))
_REACHED = """
reached(a, b) AS (FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[n + 1:n + 5], ' ')
                                    FOR n IN range(greatest(len(w) - 4, 1))]) AS shingle
    FROM (SELECT doc_id, {_LOWER_WORDS} AS w FROM documents) WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    WHERE x.doc_id != y.doc_id GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))), {_REACHED}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       least(doc_id, (SELECT min(b) FROM reached WHERE a = doc_id)) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM documents d"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format("text")} AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 18)) AS start,
           unnest([array_to_string(w[n:n + 19], ' ') FOR n IN range(1, len(w) - 18)]) AS words
    FROM texts),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place, true AS gone
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY words ORDER BY doc_id, start) > 1))
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM documents
LEFT JOIN (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM texts)
    USING (doc_id)
LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', latest, NULL) AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY payload) AS latest
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

# Covers every column of document_scores except the n-gram model's score.
BASELINE_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out,
           unnest(list_append({_LOWER_WORDS}, ' end')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token),
     (SELECT coalesce(sum(c), 0) AS n, count(*) AS v FROM counts)
GROUP BY ALL"""

NEAR_VECTOR_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id != y.vec_id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.9 END),
{_REACHED}
SELECT *, vec_id = component_id AS kept
FROM (SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
             least(vec_id, (SELECT min(b) FROM reached WHERE a = vec_id)) AS component_id
      FROM embeddings)"""
