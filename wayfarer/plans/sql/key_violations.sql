-- Null and duplicate primary keys and dangling references.
WITH ts AS (SELECT 1)
SELECT 'users' AS table_name, 'duplicate_key' AS rule, CAST(user_id AS VARCHAR) AS key_text, count(*)::BIGINT AS rows
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
UNION ALL SELECT 'calendar_events', 'duplicate_key', event_id, count(*) FROM calendar_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
UNION ALL SELECT 'route_options', 'duplicate_key', option_id, count(*) FROM route_options WHERE option_id IS NOT NULL GROUP BY option_id HAVING count(*) >= 2
UNION ALL SELECT 'route_legs', 'duplicate_key', leg_id, count(*) FROM route_legs WHERE leg_id IS NOT NULL GROUP BY leg_id HAVING count(*) >= 2
UNION ALL SELECT 'weather_forecast', 'duplicate_key',
  area || '|' || regexp_replace(strftime(make_timestamp(epoch_us(valid_start)), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', '') || '|'
       || regexp_replace(strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), count(*)
  FROM weather_forecast WHERE area IS NOT NULL AND valid_start IS NOT NULL AND fetched_at IS NOT NULL
  GROUP BY area, valid_start, fetched_at HAVING count(*) >= 2
UNION ALL SELECT 'bus_arrivals', 'duplicate_key',
  bus_stop_code || '|' || service_no || '|' || regexp_replace(strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), count(*)
  FROM bus_arrivals WHERE bus_stop_code IS NOT NULL AND service_no IS NOT NULL AND fetched_at IS NOT NULL
  GROUP BY bus_stop_code, service_no, fetched_at HAVING count(*) >= 2
UNION ALL SELECT 'train_alerts', 'duplicate_key', alert_id, count(*) FROM train_alerts WHERE alert_id IS NOT NULL GROUP BY alert_id HAVING count(*) >= 2
UNION ALL SELECT 'predictions', 'duplicate_key', prediction_id, count(*) FROM predictions WHERE prediction_id IS NOT NULL GROUP BY prediction_id HAVING count(*) >= 2
UNION ALL SELECT 'pipeline_runs', 'duplicate_key', run_id, count(*) FROM pipeline_runs WHERE run_id IS NOT NULL GROUP BY run_id HAVING count(*) >= 2
UNION ALL SELECT 'users', 'null_key', '', count(*) FROM users WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'calendar_events', 'null_key', '', count(*) FROM calendar_events WHERE event_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'route_options', 'null_key', '', count(*) FROM route_options WHERE option_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'route_legs', 'null_key', '', count(*) FROM route_legs WHERE leg_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'train_alerts', 'null_key', '', count(*) FROM train_alerts WHERE alert_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'predictions', 'null_key', '', count(*) FROM predictions WHERE prediction_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'pipeline_runs', 'null_key', '', count(*) FROM pipeline_runs WHERE run_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'calendar_events', 'orphan:user_id', CAST(user_id AS VARCHAR), count(*) FROM calendar_events
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'route_options', 'orphan:event_id', event_id, count(*) FROM route_options
  WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM calendar_events WHERE event_id IS NOT NULL) GROUP BY event_id
UNION ALL SELECT 'route_legs', 'orphan:option_id', option_id, count(*) FROM route_legs
  WHERE option_id IS NOT NULL AND option_id NOT IN (SELECT option_id FROM route_options WHERE option_id IS NOT NULL) GROUP BY option_id
UNION ALL SELECT 'predictions', 'orphan:event_id', event_id, count(*) FROM predictions
  WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM calendar_events WHERE event_id IS NOT NULL) GROUP BY event_id
UNION ALL SELECT 'predictions', 'orphan:option_id', option_id, count(*) FROM predictions
  WHERE option_id IS NOT NULL AND option_id NOT IN (SELECT option_id FROM route_options WHERE option_id IS NOT NULL) GROUP BY option_id
