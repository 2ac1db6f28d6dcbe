-- First leg per option under each transit rule.
WITH r AS (
  SELECT 'not_walk' AS rule, * FROM route_legs WHERE mode <> 'WALK'
  UNION ALL SELECT 'bus', * FROM route_legs WHERE mode = 'BUS'
  UNION ALL SELECT 'transit', * FROM route_legs WHERE mode IN ('BUS', 'MRT', 'LRT')
  UNION ALL SELECT 'transit_service', * FROM route_legs WHERE mode IN ('BUS', 'MRT', 'LRT') AND service_no <> ''
)
SELECT option_id, rule, leg_id, leg_sequence, mode, service_no FROM (
  SELECT *, row_number() OVER (PARTITION BY option_id, rule ORDER BY leg_sequence, leg_id) AS rn FROM r
) WHERE rn = 1
