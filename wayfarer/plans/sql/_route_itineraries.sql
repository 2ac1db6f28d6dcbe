-- Itineraries of each appointment's newest answered route payload, numbered from 1.
WITH p AS (
  SELECT coalesce(event_id, request_key) AS event_id, fetched_at, body,
         row_number() OVER (PARTITION BY coalesce(event_id, request_key) ORDER BY fetched_at DESC, landed_at DESC) AS rn
  FROM payloads WHERE feed = 'routes' AND http_status = 200 AND json_valid(body)
), t AS (SELECT event_id, fetched_at, json_extract(body, '$.plan.itineraries[*]') AS its FROM p WHERE rn = 1)
SELECT event_id, fetched_at, i AS n, its[i] AS it FROM t, LATERAL (SELECT unnest(generate_series(1, len(its))) AS i)
