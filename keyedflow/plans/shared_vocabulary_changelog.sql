-- The shared-vocabulary join replayed: after each token (timestamp, side, partition,
-- offset, position order) the sum of both running counts of its word, once both are positive.
-- UTF-8 decoding with replacement is spelled out in SQL: the value's hex form is
-- split into valid sequences and maximal invalid subparts (two regex passes), and
-- each invalid subpart becomes U+FFFD (EF BF BD).
WITH a AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timestamp, value FROM vocab_a), b AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timestamp, value FROM vocab_b),
ta AS (SELECT 'a' AS side, "partition", "offset", "timestamp", CASE WHEN coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) = '' THEN ['']
                WHEN NOT regexp_matches(lower(coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', ''))))), '\w') THEN []
                ELSE string_split_regex(regexp_replace(lower(coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', ''))))), '\W+$', ''), '\W+') END AS t FROM a WHERE value IS NOT NULL),
tb AS (SELECT 'b' AS side, "partition", "offset", "timestamp", CASE WHEN coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) = '' THEN ['']
                WHEN NOT regexp_matches(lower(coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', ''))))), '\w') THEN []
                ELSE string_split_regex(regexp_replace(lower(coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', ''))))), '\W+$', ''), '\W+') END AS t FROM b WHERE value IS NOT NULL),
toks AS (SELECT side, "partition", "offset", "timestamp", (generate_subscripts(t, 1) - 1)::INTEGER AS position,
                unnest(t) AS word FROM (SELECT * FROM ta UNION ALL SELECT * FROM tb)),
run AS (SELECT *, count(*) OVER w AS total, count(*) FILTER (WHERE side = 'a') OVER w AS from_a FROM toks
        WINDOW w AS (PARTITION BY word ORDER BY "timestamp", side, "partition", "offset", position
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT side, "partition", "offset", position, word, total AS count FROM run WHERE from_a > 0 AND total - from_a > 0
