WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), frequent AS (
    SELECT lang, size, phrase, count(*) AS a
    FROM (
        SELECT lang, size,
               unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 5) AS sizes(size)
    )
    GROUP BY ALL
    HAVING a >= 30
), parts AS (
    SELECT *, array_to_string(string_split(phrase, ' ')[first:last], ' ') AS part
    FROM frequent, range(1, 5) AS firsts(first), range(1, 5) AS lasts(last)
    WHERE first <= last AND last <= size AND last - first + 1 < size
), counted AS (
    SELECT parts.*, frequent.a AS uses
    FROM parts JOIN frequent ON parts.lang = frequent.lang AND parts.part = frequent.phrase
), weakest AS (
    SELECT lang, phrase, head.a, head.uses AS l, rest.uses AS r, (2000000::HUGEINT * head.a // (l + r))::BIGINT AS score
    FROM counted AS head JOIN counted AS rest USING (lang, phrase)
    WHERE head.first = 1 AND rest.first = head.last + 1 AND rest.last = rest.size
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, head.last) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
ANTI JOIN (SELECT lang, part AS phrase FROM counted WHERE 100 * a >= 80 * uses) USING (lang, phrase)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
