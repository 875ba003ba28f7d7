"""Reference SQL queries for cross-checking the output of selected jobs in DuckDB."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER best_first::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

# Covers all output columns except the count of words in fuzzy matches.
VERBATIM_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(13, len(words)) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: words[i : i + width - 1])) AS phrase
    FROM items WHERE width > 0
), places AS (
    SELECT doc_id, place, list(word) OVER (in_text ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) onward
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), phrases AS (
    SELECT doc_id, place, width, onward[:width] AS phrase
    FROM places JOIN (SELECT DISTINCT width FROM windows) ON width <= len(onward)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS item_count,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(item_count, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

# Covers all output columns except those affected by fuzzy matches.
BASE_LICENSE_NOTICES = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, place AS word, CASE
        WHEN [word, lead(word) OVER in_text] = ['cc', 'by'] THEN 'cc-by'
        ELSE CASE [word, lead(word) OVER in_text, lead(word, 2) OVER in_text]
            WHEN ['general', 'public', 'license'] THEN 'gpl'
            WHEN ['all', 'rights', 'reserved'] THEN 'reserved' END END AS label
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, count(*) AS total, min(word) AS first_word, max(word) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS listed
    FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(total, 0) AS n_base, first_word, last_word,
    coalesce(listed, '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id)
"""

# Two words are one edit apart if they match after deleting the same position from both, or if
# deleting a letter from one gives the other.
SPELLING_VARIANTS = r"""
WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
), words AS MATERIALIZED (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
        count(*) AS n
    FROM runs WHERE length(run) >= 6 GROUP BY word HAVING n >= 5
), gaps AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT gaps.word, rest FROM gaps JOIN words ON rest = words.word
    UNION SELECT rest, gaps.word FROM gaps JOIN words ON rest = words.word
), best AS (
    SELECT near.word, count(*) AS near_words, max(n) AS top_n,
        first(other ORDER BY n DESC, other) AS top
    FROM near JOIN words ON other = words.word GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, n, coalesce(near_words, 0) AS n_near,
        CASE WHEN top_n >= 5 * n THEN top END AS form,
        CASE WHEN top_n >= 5 * n THEN top_n END AS form_n
    FROM words LEFT JOIN best USING (word)
), chains AS (
    SELECT word, word AS root, form AS further FROM forms
    UNION ALL
    SELECT chains.word, forms.word, form FROM chains JOIN forms ON further = forms.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE further IS NULL
"""

# Covers the output columns that do not depend on sampling. For each source in saturation order,
# compute the water-filling level assuming all earlier sources are capped, then take the maximum.
MIX_TARGETS = r"""
WITH docs AS (
    SELECT doc_id, source,
        len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM docs GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
"""
