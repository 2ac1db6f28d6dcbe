-- Active heavy alerts matched to options by rail line.
WITH lines AS (
  SELECT DISTINCT option_id, service_no AS affected_line FROM route_legs
  WHERE mode IN ('MRT', 'LRT') AND service_no <> ''
)
SELECT l.option_id, a.alert_id, a.affected_line, a.message, a.fetched_at,
       CAST(row_number() OVER (PARTITION BY l.option_id ORDER BY a.fetched_at DESC, a.alert_id DESC) AS INTEGER) AS alert_pos
FROM lines l JOIN {{active_alerts}} a ON a.affected_line = l.affected_line
