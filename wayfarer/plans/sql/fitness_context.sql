-- Today's step progress and recovery band for every offered walk.
WITH w AS (SELECT * FROM {{walk_alternatives}} WHERE offered),
s AS (SELECT user_id, steps FROM {{daily_steps}} WHERE day = DATE '2025-03-30'),
r AS (
  SELECT user_id,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.records[0].score.recovery_score') AS DOUBLE) END AS recovery_score,
         row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, landed_at DESC) AS rn
  FROM payloads WHERE feed = 'recovery' AND fetched_at <= TIMESTAMPTZ '2025-03-30 00:00:00+00'
    AND TRY_CAST(request_key AS DATE) = DATE '2025-03-30'
), rr AS (SELECT user_id, recovery_score FROM r WHERE rn = 1)
SELECT w.event_id, w.user_id, s.steps AS today_steps, (s.steps + w.steps)::BIGINT AS projected_steps,
       CASE WHEN s.steps IS NOT NULL THEN least(100, round_even((s.steps + w.steps) / 10000.0 * 100, 0)) END::INTEGER AS goal_pct,
       rr.recovery_score,
       CASE WHEN rr.recovery_score >= 67 THEN 'green' WHEN rr.recovery_score >= 34 THEN 'yellow'
            WHEN rr.recovery_score IS NOT NULL THEN 'red' END AS recovery_band
FROM w LEFT JOIN s ON s.user_id = w.user_id LEFT JOIN rr ON rr.user_id = w.user_id
