-- The current count per word of the counts changelog: per partition the greatest
-- usable offset decides, across partitions the latest deciding time (then partition).
-- UTF-8 decoding with replacement is spelled out in SQL: the value's hex form is
-- split into valid sequences and maximal invalid subparts (two regex passes), and
-- each invalid subpart becomes U+FFFD (EF BF BD).
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timestamp, key, value FROM count_updates),
usable AS (SELECT coalesce(try(decode(key)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(key), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) AS word, CASE WHEN octet_length(value) = 8 THEN CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808::UBIGINT THEN (('0x' || hex(value))::UBIGINT - 9223372036854775808::UBIGINT)::BIGINT - 9223372036854775807 - 1 ELSE ('0x' || hex(value))::UBIGINT::BIGINT END END AS count, "partition", "offset", "timestamp"
           FROM recs WHERE key IS NOT NULL AND (value IS NULL OR octet_length(value) = 8)),
per_part AS (SELECT word, "partition", arg_max_null(count, "offset") AS count, max("offset") AS "offset",
                    arg_max("timestamp", "offset") AS "timestamp" FROM usable GROUP BY word, "partition"),
ranked AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY "timestamp" DESC, "partition" DESC) AS rn
           FROM per_part)
SELECT word, count, "partition", "offset" FROM ranked WHERE rn = 1 AND count IS NOT NULL
