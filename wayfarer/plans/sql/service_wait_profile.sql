-- Waits and crowding per bus service and local hour of the poll; copies count once.
WITH a AS (
  SELECT DISTINCT bus_stop_code, service_no, fetched_at, next_bus_mins, load FROM bus_arrivals
  WHERE fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
), g AS (
  SELECT service_no, hour(make_timestamp(epoch_us(fetched_at) + 28800000000))::INTEGER AS local_hour,
         count(*)::BIGINT AS polls, avg(next_bus_mins) AS mean_wait_min, max(next_bus_mins) AS max_wait_min,
         avg(CASE WHEN next_bus_mins > 10 THEN 1.0 ELSE 0.0 END) AS long_wait_share,
         count(*) FILTER (WHERE load IN ('SEA', 'SDA', 'LSD')) AS known,
         count(*) FILTER (WHERE load = 'SEA') AS sea, count(*) FILTER (WHERE load = 'SDA') AS sda,
         count(*) FILTER (WHERE load = 'LSD') AS lsd
  FROM a GROUP BY 1, 2
)
SELECT service_no, local_hour, polls, mean_wait_min, max_wait_min, long_wait_share,
       CASE WHEN known > 0 THEN sea / known END AS seats_share, CASE WHEN known > 0 THEN sda / known END AS standing_share,
       CASE WHEN known > 0 THEN lsd / known END AS limited_share
FROM g
