-- The eleven journey-time features of every scored option.
WITH s AS (SELECT * FROM {{scoring_inputs}}),
f AS (
  SELECT option_id, base_duration, next_bus_mins, coalesce(walk_distance_m, 0)::INTEGER AS walk_distance_m,
         coalesce(num_transfers, 0)::INTEGER AS num_transfers, is_rainy::INTEGER AS is_rainy,
         is_rainy::INTEGER * coalesce(walk_distance_m, 0) / 1000.0 AS rain_exposure,
         CASE WHEN hour_of_day IN (7, 8, 17, 18, 19) AND day_of_week < 5 THEN 1 ELSE 0 END AS rush_hour,
         CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, hour_of_day, day_of_week,
         CASE load WHEN 'SEA' THEN 0 WHEN 'SDA' THEN 1 WHEN 'LSD' THEN 2 ELSE 0 END AS bus_crowd_score
  FROM s
)
SELECT *, [base_duration, next_bus_mins, walk_distance_m, num_transfers, is_rainy, rain_exposure, rush_hour,
           is_weekend, hour_of_day, day_of_week, bus_crowd_score]::DOUBLE[] AS features
FROM f
