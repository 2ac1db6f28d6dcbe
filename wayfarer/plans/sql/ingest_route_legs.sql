-- Route legs after replacing the legs of every refreshed appointment.
WITH it AS (SELECT * FROM {{_route_itineraries}}),
l AS (
  SELECT event_id, n, fetched_at, j, legs[j] AS leg
  FROM (SELECT *, json_extract(it, '$.legs[*]') AS legs FROM it), LATERAL (SELECT unnest(generate_series(1, len(legs))) AS j)
), m AS (
  SELECT *, json_extract_string(leg, '$.mode') AS raw_mode,
         CASE WHEN json_type(json_extract(leg, '$.route')) = 'OBJECT' THEN json_extract_string(leg, '$.route.shortName') END AS short
  FROM l
), new AS (
  SELECT event_id || '_ROUTE_' || n || '_LEG_' || j AS leg_id, event_id || '_ROUTE_' || n AS option_id, j::INTEGER AS leg_sequence,
         CASE WHEN raw_mode IS NULL THEN 'WALK' WHEN raw_mode IN ('SUBWAY', 'RAIL') THEN 'MRT' WHEN raw_mode = 'TRAM' THEN 'LRT' ELSE raw_mode END AS mode,
         CASE WHEN coalesce(json_extract_string(leg, '$.routeId'), '') <> '' THEN json_extract_string(leg, '$.routeId')
              WHEN coalesce(short, '') <> '' THEN short ELSE '' END AS service_no,
         coalesce(json_extract_string(leg, '$.from.name'), '') AS from_name,
         coalesce(json_extract_string(leg, '$.to.name'), '') AS to_name,
         coalesce(round_even(TRY_CAST(json_extract(leg, '$.duration') AS DOUBLE) / 60, 0), 0)::INTEGER AS duration_min,
         coalesce(round_even(TRY_CAST(json_extract(leg, '$.distance') AS DOUBLE), 0), 0)::INTEGER AS distance_m,
         CASE WHEN raw_mode IS NULL OR raw_mode = 'WALK' THEN NULL
              ELSE coalesce(json_array_length(json_extract(leg, '$.intermediateStops')), 0) + 1 END::INTEGER AS num_stops,
         fetched_at, event_id
  FROM m
), stale AS (
  SELECT option_id FROM route_options WHERE event_id IN (SELECT DISTINCT event_id FROM it)
  UNION SELECT option_id FROM new
)
SELECT * FROM (
  SELECT * FROM route_legs WHERE option_id NOT IN (SELECT option_id FROM stale)
  UNION ALL SELECT * EXCLUDE (event_id) FROM new
) WHERE option_id IN (SELECT option_id FROM {{ingest_route_options}})
