-- The 2000 best phrases of two or three words in each language, counted in full.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS words FROM pieces
), occurrences AS (
    SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2), lambda i: list_aggregate(words[i:i + size - 1], 'string_agg', ' '))) AS phrase
    FROM worded, (VALUES (1), (2), (3)) AS sizes(size)
), counts AS (
    SELECT lang, size, phrase, count(*)::HUGEINT AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 10
), cuts AS (
    SELECT lang, size, phrase, a, k,
           list_aggregate(words[1:k], 'string_agg', ' ') AS head, list_aggregate(words[k + 1:], 'string_agg', ' ') AS tail
    FROM candidates, (VALUES (1), (2)) AS places(k) WHERE k < size
), scored AS (
    SELECT c.*, h.f AS l, t.f AS r, 1000000 * a * a // (h.f * t.f) AS score
    FROM cuts c JOIN counts h ON h.lang = c.lang AND h.phrase = c.head JOIN counts t ON t.lang = c.lang AND t.phrase = c.tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), kept AS (
    SELECT * FROM scored s WHERE NOT EXISTS (
        FROM candidates longer WHERE longer.lang = s.lang AND longer.size > s.size AND 100 * longer.a >= 50 * s.a
        AND s.phrase IN (array_to_string(longer.words[1:2], ' '), array_to_string(longer.words[2:3], ' ')))
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)::INTEGER AS rank, phrase,
       a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
