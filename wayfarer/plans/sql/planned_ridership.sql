-- Passengers that recommended trips put on each service per half hour, and how often its buses are full then.
WITH b AS (
  SELECT e.user_id, l.mode, l.service_no, time_bucket(INTERVAL 30 MINUTE, e.leave_by + coalesce((
           SELECT sum(x.duration_min) FROM route_legs x WHERE x.option_id = l.option_id AND x.leg_sequence < l.leg_sequence
         ), 0)::INT * INTERVAL 1 MINUTE) AS slot_start
  FROM {{enriched_routes}} e JOIN route_legs l ON l.option_id = e.option_id
  WHERE e.route_rank = 1 AND e.start_time > TIMESTAMPTZ '2025-03-30 00:00:00+00'
    AND l.mode IN ('BUS', 'MRT', 'LRT') AND l.service_no <> ''
), f AS (
  SELECT service_no, floor(epoch(fetched_at) / 1800) % 48 AS half_hour, avg((load = 'LSD')::INT) AS full_share
  FROM (SELECT DISTINCT * FROM bus_arrivals WHERE load <> '' AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00')
  GROUP BY ALL
), g AS (
  SELECT mode, service_no, slot_start, count(*) AS boardings, count(DISTINCT user_id) AS travellers FROM b GROUP BY ALL
)
SELECT g.*, f.full_share FROM g
LEFT JOIN f ON g.mode = 'BUS' AND f.service_no = g.service_no AND f.half_hour = floor(epoch(g.slot_start) / 1800) % 48
