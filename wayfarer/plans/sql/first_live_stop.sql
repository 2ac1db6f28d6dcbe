-- The nearest candidate stop whose arrival service answered; a 404 or no response moves on.
WITH c AS (SELECT * FROM {{nearest_stops}}),
resp AS (
  SELECT user_id, request_key AS bus_stop_code, http_status,
         row_number() OVER (PARTITION BY user_id, request_key ORDER BY fetched_at DESC, landed_at DESC) AS rn
  FROM payloads WHERE feed = 'bus_arrivals' AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
), j AS (
  SELECT c.*, r.http_status, row_number() OVER (PARTITION BY c.user_id ORDER BY c.rank) AS k
  FROM c JOIN resp r ON r.user_id = c.user_id AND r.bus_stop_code = c.bus_stop_code AND r.rn = 1
  WHERE r.http_status <> 404
)
SELECT user_id, bus_stop_code, rank, distance_m FROM j WHERE k = 1 AND http_status = 200
