-- Texts of addr_input resolved through geo_answers(term, lat, lng), both defined by the caller.
WITH c AS (SELECT * FROM {{_terms}}),
r AS (
  SELECT c.address, h.lat, h.lng, c.term, row_number() OVER (PARTITION BY c.address ORDER BY c.priority) AS rn
  FROM c JOIN geo_answers h ON h.term = c.term
  WHERE h.lat BETWEEN 1.15 AND 1.47 AND h.lng BETWEEN 103.6 AND 104.1
)
SELECT a.address, r.lat, r.lng, r.term
FROM (SELECT DISTINCT address FROM addr_input WHERE address IS NOT NULL) a LEFT JOIN r ON r.address = a.address AND r.rn = 1
