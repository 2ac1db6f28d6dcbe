-- Arrival history after upserting every answered arrival poll, one row per key.
WITH p AS (
  SELECT request_key AS bus_stop_code, fetched_at, landed_at, json_extract(body, '$.Services[*]') AS s
  FROM payloads WHERE feed = 'bus_arrivals' AND http_status = 200 AND json_valid(body)
), x AS (
  SELECT bus_stop_code, fetched_at, landed_at, s[i] AS sv
  FROM p, LATERAL (SELECT unnest(generate_series(1, len(s))) AS i)
), parsed AS (
  SELECT bus_stop_code, coalesce(json_extract_string(sv, '$.ServiceNo'), '') AS service_no,
         TRY_CAST(nullif(trim(json_extract_string(sv, '$.NextBus.EstimatedArrival')), '') AS TIMESTAMPTZ) AS a1,
         TRY_CAST(nullif(trim(json_extract_string(sv, '$.NextBus2.EstimatedArrival')), '') AS TIMESTAMPTZ) AS a2,
         coalesce(json_extract_string(sv, '$.NextBus.Load'), '') AS load, fetched_at, landed_at
  FROM x
), new AS (
  SELECT bus_stop_code, service_no,
         greatest(0, round_even((epoch_us(a1) - epoch_us(fetched_at)) / 60000000.0, 0))::INTEGER AS next_bus_mins,
         CASE WHEN a2 IS NOT NULL THEN greatest(0, round_even((epoch_us(a2) - epoch_us(fetched_at)) / 60000000.0, 0))::INTEGER END AS next_bus2_mins,
         load, fetched_at, landed_at, 1 AS prio
  FROM parsed WHERE a1 IS NOT NULL
), u AS (
  SELECT DISTINCT bus_stop_code, service_no, next_bus_mins, next_bus2_mins, load, fetched_at, NULL::TIMESTAMPTZ AS landed_at, 0 AS prio
  FROM bus_arrivals
  UNION ALL SELECT * FROM new
)
SELECT bus_stop_code, service_no, next_bus_mins, next_bus2_mins, load, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY bus_stop_code, service_no, fetched_at
                               ORDER BY prio DESC, landed_at DESC NULLS LAST, next_bus_mins DESC, next_bus2_mins DESC NULLS LAST, load DESC) AS rn
  FROM u) WHERE rn = 1
