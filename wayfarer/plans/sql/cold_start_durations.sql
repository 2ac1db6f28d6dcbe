-- Rule-based journey-time labels for the scored options.
WITH f AS (SELECT * FROM {{duration_features}}),
o AS (
  SELECT option_id, base_duration AS b,
         CASE WHEN is_rainy = 1 THEN base_duration * 0.08 + 5 ELSE 0 END
         + CASE WHEN rush_hour = 1 THEN base_duration * 0.15 ELSE 0 END
         - CASE WHEN is_weekend = 1 THEN base_duration * 0.05 ELSE 0 END
         + CASE WHEN next_bus_mins > 10 THEN 8 ELSE 0 END
         + CASE WHEN bus_crowd_score = 2 THEN 3 ELSE 0 END AS over
  FROM f
)
SELECT option_id, greatest(trunc(b::DOUBLE + over::DOUBLE), b)::INTEGER AS label_min FROM o
