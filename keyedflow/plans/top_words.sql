-- The 100 most frequent words, ties by word in code-point (byte) order.
-- UTF-8 decoding with replacement is spelled out in SQL: the value's hex form is
-- split into valid sequences and maximal invalid subparts (two regex passes), and
-- each invalid subpart becomes U+FFFD (EF BF BD).
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM text_lines),
txt AS (SELECT coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) AS line FROM recs WHERE value IS NOT NULL),
counts AS (SELECT word, count(*) AS count FROM (SELECT unnest(CASE WHEN line = '' THEN ['']
                WHEN NOT regexp_matches(lower(line), '\w') THEN []
                ELSE string_split_regex(regexp_replace(lower(line), '\W+$', ''), '\W+') END) AS word FROM txt) GROUP BY word),
ranked AS (SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM counts)
SELECT rank::INTEGER AS rank, word, count FROM ranked WHERE rank <= 100
