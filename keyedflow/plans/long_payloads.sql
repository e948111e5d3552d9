-- Count payloads read as 8-byte big-endian integers and encoded again.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM count_updates)
SELECT "partition", "offset", CASE WHEN octet_length(value) = 8 THEN CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808::UBIGINT THEN (('0x' || hex(value))::UBIGINT - 9223372036854775808::UBIGINT)::BIGINT - 9223372036854775807 - 1 ELSE ('0x' || hex(value))::UBIGINT::BIGINT END END AS count,
       CASE WHEN value IS NOT NULL AND octet_length(value) <> 8 THEN 'bad length' END AS error,
       CASE WHEN octet_length(value) = 8 THEN hex(value) END AS hex
FROM recs
