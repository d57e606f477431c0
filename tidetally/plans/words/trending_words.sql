WITH minutes AS (
  SELECT sec // 60 * 60 AS minute_start, word, count(*) AS n FROM words WHERE origin = 'socket' GROUP BY ALL)
SELECT m.minute_start, m.word, m.n, coalesce(p.n, 0) AS n_before
FROM minutes m LEFT JOIN minutes p ON p.word = m.word AND p.minute_start = m.minute_start - 60
WHERE m.n >= 10 AND m.n >= 3 * coalesce(p.n, 0)
