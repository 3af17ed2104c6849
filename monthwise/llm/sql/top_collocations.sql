WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(string_split_regex(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, words[place : place + size - 1] AS words, count(*) AS a
    FROM (SELECT *, unnest([1, 2, 3]) AS size FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces))
    WHERE place + size - 1 <= len(words)
    GROUP BY 1, 2
    HAVING count(*) >= 10
), extensions AS (
    SELECT lang, words, max(a) AS longer
    FROM (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM counts WHERE len(words) = 3)
    GROUP BY ALL
), scored AS (
    SELECT whole.lang, whole.words, whole.a, head.a AS l, rest.a AS r, cut,
        (1000000::HUGEINT * whole.a * whole.a // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[1:cut]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score, cut
FROM scored
LEFT JOIN extensions USING (lang, words)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE longer IS NULL OR 100 * longer < 50 * a
QUALIFY rank <= 2000
