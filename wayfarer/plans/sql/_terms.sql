-- Ordered geocoder search terms of the texts in addr_input(address), a table the caller defines.
WITH a AS (SELECT DISTINCT address FROM addr_input WHERE address IS NOT NULL),
t AS (
  SELECT address,
         regexp_replace(replace(address, ', Singapore', ''), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS t2v,
         regexp_extract(address, '\b(\d{6})\b', 1) AS post
  FROM a
), u AS (
  SELECT *, CASE WHEN t2v <> address THEN t2v END AS t2,
         regexp_replace(split_part(t2v, ',', 1), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS t3v
  FROM t
), v AS (
  SELECT *, CASE WHEN t3v <> '' AND t3v <> address AND t3v <> coalesce(t2, '') THEN t3v END AS t3 FROM u
), w AS (
  SELECT address, list_filter([CASE WHEN post <> '' AND post <> address AND post <> coalesce(t2, '') AND post <> coalesce(t3, '') THEN post END,
                               address, t2, t3], lambda x: x IS NOT NULL) AS terms
  FROM v
)
SELECT address, CAST(i AS INTEGER) AS priority, terms[i] AS term
FROM w, LATERAL (SELECT unnest(generate_series(1, len(terms))) AS i)
