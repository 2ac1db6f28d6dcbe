-- Long walks on options whose destination expects rain.
SELECT l.option_id, l.leg_id, l.leg_sequence,
       '⚠ Rain during ' || l.duration_min || '-min walk (' || l.distance_m || 'm): ' || l.from_name || ' → ' || l.to_name AS warning
FROM route_legs l
WHERE l.mode = 'WALK' AND l.distance_m > 400
  AND l.option_id IN (SELECT option_id FROM {{enriched_routes}} WHERE is_rainy)
