-- Newest snapshot of each (stop, service) at the clock.
SELECT DISTINCT bus_stop_code, service_no, next_bus_mins, next_bus2_mins, load, fetched_at
FROM (
  SELECT *, rank() OVER (PARTITION BY bus_stop_code, service_no ORDER BY fetched_at DESC) AS rk
  FROM bus_arrivals WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
) WHERE rk = 1
