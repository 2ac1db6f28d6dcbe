-- Alert table after upserting the messages of every disrupted poll by alert id.
WITH p AS (
  SELECT fetched_at, landed_at, json_extract(body, '$.value.Message[*]') AS m
  FROM payloads
  WHERE feed = 'train_alerts' AND http_status = 200 AND json_valid(body)
    AND json_extract(body, '$.value.Status') IS NOT NULL AND trim(json_extract_string(body, '$.value.Status')) <> '1'
), x AS (
  SELECT fetched_at, landed_at, i - 1 AS pos, m[i] AS msg FROM p, LATERAL (SELECT unnest(generate_series(1, len(m))) AS i)
), new AS (
  SELECT 'ALERT_' || strftime(make_timestamp(epoch_us(fetched_at)), '%Y%m%d%H%M%S') || '_' || coalesce(json_extract_string(msg, '$.CreatedDate'), '') AS alert_id,
         coalesce(json_extract_string(msg, '$.AffectedLines'), '') AS affected_line,
         coalesce(json_extract_string(msg, '$.Message'), '') AS message,
         CASE WHEN contains(lower(coalesce(json_extract_string(msg, '$.Message'), '')), 'heavy') THEN 'HEAVY' ELSE 'MODERATE' END AS severity,
         fetched_at, landed_at, pos, 1 AS prio
  FROM x
), u AS (
  SELECT alert_id, affected_line, message, severity, fetched_at, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS pos, 0 AS prio FROM train_alerts
  UNION ALL SELECT * FROM new
)
SELECT alert_id, affected_line, message, severity, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY prio DESC, pos DESC NULLS LAST, fetched_at DESC, landed_at DESC NULLS LAST,
                                                            affected_line DESC, message DESC) AS rn
  FROM u) WHERE rn = 1
