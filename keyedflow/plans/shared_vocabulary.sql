-- Words found in both vocabulary topics, with the sum of their counts.
-- UTF-8 decoding with replacement is spelled out in SQL: the value's hex form is
-- split into valid sequences and maximal invalid subparts (two regex passes), and
-- each invalid subpart becomes U+FFFD (EF BF BD).
WITH a AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM vocab_a), b AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM vocab_b),
ca AS (SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) = '' THEN ['']
                WHEN NOT regexp_matches(lower(coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', ''))))), '\w') THEN []
                ELSE string_split_regex(regexp_replace(lower(coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', ''))))), '\W+$', ''), '\W+') END) AS word FROM a WHERE value IS NOT NULL) GROUP BY word),
cb AS (SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) = '' THEN ['']
                WHEN NOT regexp_matches(lower(coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', ''))))), '\w') THEN []
                ELSE string_split_regex(regexp_replace(lower(coalesce(try(decode(value)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(value), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', ''))))), '\W+$', ''), '\W+') END) AS word FROM b WHERE value IS NOT NULL) GROUP BY word)
SELECT ca.word, ca.n + cb.n AS count FROM ca JOIN cb ON ca.word = cb.word
