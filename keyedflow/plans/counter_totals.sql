-- Totals of restarted counters. Words are compared as text, invalid UTF-8 sequences as U+FFFD.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM count_updates
              WHERE key IS NOT NULL AND octet_length(value) = 8),
once AS (SELECT "partition", key, value, "timestamp", min("offset") AS o FROM recs GROUP BY ALL),
counts AS (SELECT coalesce(try(decode(key)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(key), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) AS word,
                  "partition", o, ('0x' || hex(value))::UBIGINT::HUGEINT AS u FROM once),
signed AS (SELECT word, "partition", o, CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS c FROM counts),
steps AS (SELECT word, c, lag(c) OVER (PARTITION BY word, "partition" ORDER BY o) AS b FROM signed)
SELECT word, sum(CASE WHEN b IS NULL OR c < b THEN c ELSE c - b END)::BIGINT AS total, count(*) FILTER (c < b) AS restarts
FROM steps GROUP BY word
