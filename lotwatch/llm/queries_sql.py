"""DuckDB reference SQL that produces the expected results for the corpus query tests."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

# Water-filling allocation: cap the k smallest sources (relative to weight) at three copies each and
# divide the remaining words by the remaining weight. Words per unit weight is the maximum over k.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER smaller, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER smaller, 0)) AS level
    FROM sources
    WINDOW smaller AS (
        ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, size, source_size,
    least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\n-\r]')), '[^ \t]+') AS words
    FROM documents
), places AS (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM pieces
), singles AS (
    SELECT lang, x, count(*) AS f FROM places GROUP BY ALL
), pairs AS (
    SELECT lang, x, y, count(*) AS f FROM places WHERE y IS NOT NULL GROUP BY ALL HAVING f >= 10
), triples AS (
    SELECT lang, x, y, z, count(*) AS f FROM places WHERE z IS NOT NULL GROUP BY ALL HAVING f >= 10
), counts AS (
    SELECT lang, x AS side, f FROM singles UNION ALL SELECT lang, x || ' ' || y, f FROM pairs
), holders AS (
    SELECT lang, x, y, f FROM triples UNION ALL SELECT lang, y, z, f FROM triples
), cuts AS (
    SELECT lang, 1 AS k, x AS head, y AS rest, f AS a FROM pairs p WHERE NOT EXISTS (
        FROM holders h WHERE h.lang = p.lang AND h.x = p.x AND h.y = p.y AND 2 * h.f >= p.f)
    UNION ALL SELECT lang, 1, x, y || ' ' || z, f FROM triples
    UNION ALL SELECT lang, 2, x || ' ' || y, z, f FROM triples
), scored AS (
    SELECT DISTINCT ON (c.lang, phrase) c.lang, head || ' ' || rest AS phrase, a, h.f AS l,
        t.f AS r, (1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.side = head
    JOIN counts t ON t.lang = c.lang AND t.side = rest
    ORDER BY c.lang, phrase, score, k
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM singles GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
