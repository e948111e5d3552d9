-- Text-line payload classes per partition.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM text_lines),
c AS (SELECT "partition",
        CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
             WHEN try(decode(value)) IS NULL THEN 'invalid'
             WHEN regexp_full_match(decode(value), '[\t\n\x{0B}\f\r \x{85}\x{A0}\p{Zs}]+') THEN 'blank'
             WHEN NOT regexp_matches(decode(value), '[A-Za-z0-9_]') THEN 'no_words'
             ELSE 'ok' END AS class FROM recs)
SELECT "partition", class, count(*) AS records FROM c GROUP BY ALL
