-- Arrival and slack when leaving at the clock, counting the first bus wait beyond five minutes.
WITH fb AS (
  SELECT option_id, service_no FROM {{first_transit_legs}} WHERE rule = 'bus' AND service_no <> ''
), svc AS (
  SELECT service_no, next_bus_mins FROM (
    SELECT *, row_number() OVER (PARTITION BY service_no ORDER BY fetched_at DESC, bus_stop_code) AS rn
    FROM bus_arrivals WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00') WHERE rn = 1
), j AS (
  SELECT b.event_id, b.start_time, b.total_duration_min,
         CAST(CASE WHEN s.next_bus_mins > 5 THEN s.next_bus_mins - 5 ELSE 0 END AS INTEGER) AS extra_wait_min
  FROM {{best_routes}} b LEFT JOIN fb ON fb.option_id = b.option_id LEFT JOIN svc s ON s.service_no = fb.service_no
), a AS (
  SELECT *, TIMESTAMPTZ '2025-03-30 00:00:00+00' + (total_duration_min + extra_wait_min) * INTERVAL 1 MINUTE AS arrival FROM j
)
SELECT event_id, extra_wait_min, arrival, (epoch_us(start_time) - epoch_us(arrival)) / 60000000.0 AS mins_early FROM a
