-- Object records routed to key mod 50 as a signed 32-bit integer, with the reason when they cannot be.
-- UTF-8 decoding with replacement is spelled out in SQL: the value's hex form is
-- split into valid sequences and maximal invalid subparts (two regex passes), and
-- each invalid subpart becomes U+FFFD (EF BF BD).
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key FROM object_records),
k AS (SELECT "partition", "offset", coalesce(try(decode(key)), decode(unhex(replace(replace(regexp_replace(regexp_replace(hex(key), '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2})', 'G\1H\2', 'g'), 'H[0-9A-F]+', 'EFBFBD', 'g'), 'G', ''), 'H', '')))) AS key FROM recs),
p AS (SELECT *, regexp_full_match(key, '[+-]?[0-9]+') AS is_int,
             regexp_replace(key, '^[+-]?0*', '') AS digits FROM k),
v AS (SELECT *, CASE WHEN is_int AND length(digits) <= 10
                     THEN (CASE WHEN starts_with(key, '-') THEN -1 ELSE 1 END) * coalesce(TRY_CAST(nullif(digits, '') AS BIGINT), 0) END AS n
      FROM p),
routed AS (SELECT "partition", "offset", key,
                  CASE WHEN key IS NULL THEN 'null key' WHEN NOT is_int THEN 'not an integer'
                       WHEN n IS NULL OR n < -2147483648 OR n > 2147483647 THEN 'out of range'
                       WHEN n % 50 < 0 THEN 'negative partition' END AS error, n FROM v)
SELECT "partition", "offset", key, CASE WHEN error IS NULL THEN (n % 50)::INTEGER END AS target, error FROM routed
