-- Walking instead of the recommended route: distance, minutes, steps, calories and whether it is offered.
WITH b AS (SELECT * FROM {{best_routes}}),
j AS (
  SELECT b.user_id, b.event_id, b.is_rainy, m.is_walk_only,
         2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_m
  FROM b JOIN calendar_events e ON e.event_id = b.event_id
  LEFT JOIN {{detect_origins}} o ON o.user_id = b.user_id
  LEFT JOIN {{route_modes}} m ON m.option_id = b.option_id,
  LATERAL (SELECT pow(sin(radians(e.dest_lat - o.origin_lat) / 2), 2)
                  + cos(radians(o.origin_lat)) * cos(radians(e.dest_lat)) * pow(sin(radians(e.dest_lng - o.origin_lng) / 2), 2) AS a)
  WHERE e.dest_lat IS NOT NULL AND e.dest_lng IS NOT NULL
)
SELECT user_id, event_id, distance_m,
       round_even(distance_m / 1000 / 5 * 60, 0)::INTEGER AS walk_min,
       round_even(distance_m / 0.75, 0)::INTEGER AS steps,
       round_even(distance_m / 1000 * 63, 0)::INTEGER AS kcal,
       coalesce(coalesce(is_walk_only, false) OR (NOT is_rainy AND distance_m / 1000 <= 5), false) AS offered
FROM j
