-- Every language's 2,000 strongest phrases of two or three words, counted word by word.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(translate(coalesce("text", ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), words AS (
  SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda x: x <> '') AS w, row_number() OVER () AS place FROM pieces
), places AS (
  SELECT lang, place, unnest(w) AS one, generate_subscripts(w, 1) AS i FROM words
), runs AS (
  SELECT lang, one, lead(one) OVER piece AS two, lead(one, 2) OVER piece AS three FROM places WINDOW piece AS (PARTITION BY place ORDER BY i)
), phrases AS (
  SELECT lang, 1 AS size, one AS phrase FROM runs
  UNION ALL SELECT lang, 2, one || ' ' || two FROM runs WHERE two IS NOT NULL
  UNION ALL SELECT lang, 3, one || ' ' || two || ' ' || three FROM runs WHERE three IS NOT NULL
), counts AS (
  SELECT lang, size, phrase, count(*) AS a FROM phrases GROUP BY ALL
), totals AS (
  SELECT lang, sum(a) AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
  SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND a >= 10
), cuts AS (
  SELECT c.lang, c.phrase, c.a, k, l.a AS l, r.a AS r, (1000000::HUGEINT * c.a * c.a) // (l.a::HUGEINT * r.a) AS score
  FROM candidates c, range(1, 3) AS cut(k), counts l, counts r
  WHERE k < c.size AND l.lang = c.lang AND r.lang = c.lang AND l.phrase = array_to_string(c.w[:k], ' ') AND r.phrase = array_to_string(c.w[k + 1:], ' ')
), scored AS (
  SELECT lang, phrase, a, l, r, score FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), kept AS (
  SELECT * FROM scored s WHERE NOT EXISTS (
    SELECT 1 FROM candidates c WHERE c.lang = s.lang AND c.size = 3 AND 100 * c.a >= 50 * s.a AND c.phrase <> s.phrase
      AND s.phrase IN (array_to_string(c.w[1:2], ' '), array_to_string(c.w[2:3], ' ')))
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank, phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
