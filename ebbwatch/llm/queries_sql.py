"""DuckDB SQL equivalents of the corpus queries, limited to the columns that need no model."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS_CTE},
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT overlap.doc_id, other
    FROM overlap JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
-- The CRC-32 of the id's digits, a bit at a time.
checksums AS (
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda state, bit: xor(state >> 1, xor(state & 1, bit) * 3988292384), 4294967295
    )) AS checksum
    FROM documents
),
tokens AS (
    SELECT doc_id, checksum % 5 = 1 AS held_out, unnest(list_append(words, '')) AS token
    FROM words JOIN checksums USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
corpus AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5::DOUBLE) / (train_tokens + 0.5::DOUBLE * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus GROUP BY doc_id, held_out, train_tokens
"""

URL_RULE_MATCHES = """
WITH urls AS (
    SELECT page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
rules (domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, max_by(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
