-- Words whose share of a day's tokens is at least twice that of the seven days before.
-- Invalid UTF-8 sequences are read as U+FFFD, as in the word count.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value FROM text_lines),
txt AS (SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) AS line FROM recs WHERE value IS NOT NULL),
toks AS (SELECT day, unnest(CASE WHEN line = '' THEN ['']
                WHEN NOT regexp_matches(lower(line), '\w') THEN []
                ELSE string_split_regex(regexp_replace(lower(line), '\W+$', ''), '\W+') END) AS word FROM txt),
daily AS (SELECT day, word, count(*) AS c FROM toks GROUP BY day, word),
totals AS (SELECT day, sum(c) AS t FROM daily GROUP BY day),
judged AS (SELECT d.day, d.t, sum(e.t) AS bt FROM totals d JOIN totals e ON e.day BETWEEN d.day - 7 AND d.day - 1
           GROUP BY d.day, d.t HAVING count(*) = 7),
found AS (SELECT j.day, w.word, w.c, j.t, j.bt, coalesce((SELECT sum(p.c) FROM daily p WHERE p.word = w.word AND p.day BETWEEN j.day - 7 AND j.day - 1), 0) AS b
          FROM judged j JOIN daily w ON w.day = j.day AND w.c >= 10)
SELECT day, word, c AS count, b::BIGINT AS baseline_count, CASE WHEN b > 0 THEN (c / t) / (b / bt) END AS lift
FROM found WHERE c * bt >= 2 * b * t
