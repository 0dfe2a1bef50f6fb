WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), starts AS (
    SELECT lang, words[start:start + 3] AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
         unnest(range(1, len(words) + 1)) AS places(start)
), frequent AS (
    SELECT lang, words[1:n_words] AS words, count(*) AS f
    FROM starts, range(1, 5) AS lengths(n_words)
    WHERE n_words <= len(starts.words)
    GROUP BY ALL HAVING f >= 30
), nested AS (
    SELECT lang, words[start:start + n_words - 1] AS words, max(f) AS around
    FROM frequent, range(1, 4) AS places(start), range(2, 4) AS lengths(n_words)
    WHERE n_words < len(frequent.words) AND start + n_words - 1 <= len(frequent.words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, f AS a, cut, words[1:cut] AS head, words[cut + 1:] AS tail
    FROM frequent LEFT JOIN nested USING (lang, words), range(1, 4) AS places(cut)
    WHERE cut < len(words) AND 100 * coalesce(around, 0)::HUGEINT < 80 * f::HUGEINT
), weakest AS (
    SELECT cuts.lang, phrase, a, heads.f AS l, tails.f AS r, (2000000 * a::HUGEINT // (l::HUGEINT + r))::BIGINT AS score
    FROM cuts
    JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.words = head
    JOIN frequent AS tails ON tails.lang = cuts.lang AND tails.words = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
