-- Forecast table after upserting items[0] of every answered poll, keeping each poll.
WITH p AS (
  SELECT fetched_at, landed_at, json_extract(body, '$.items[0]') AS it
  FROM payloads WHERE feed = 'weather' AND http_status = 200 AND json_valid(body)
), f AS (
  SELECT fetched_at, landed_at, it, json_extract(it, '$.forecasts[*]') AS fc FROM p WHERE it IS NOT NULL
), x AS (
  SELECT fetched_at, landed_at, it, fc[i] AS one FROM f, LATERAL (SELECT unnest(generate_series(1, len(fc))) AS i)
), new AS (
  SELECT json_extract_string(one, '$.area') AS area, json_extract_string(one, '$.forecast') AS forecast,
         coalesce(regexp_matches(lower(json_extract_string(one, '$.forecast')), 'rain|shower|thunder|drizzle'), false) AS is_rainy,
         TRY_CAST(json_extract_string(it, '$.valid_period.start') AS TIMESTAMPTZ) AS valid_start,
         TRY_CAST(json_extract_string(it, '$.valid_period.end') AS TIMESTAMPTZ) AS valid_end,
         fetched_at, landed_at, 1 AS prio
  FROM x
), u AS (
  SELECT DISTINCT area, forecast, is_rainy, valid_start, valid_end, fetched_at, NULL::TIMESTAMPTZ AS landed_at, 0 AS prio FROM weather_forecast
  UNION ALL SELECT * FROM new
)
SELECT area, forecast, is_rainy, valid_start, valid_end, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY area, valid_start, fetched_at
                               ORDER BY prio DESC, landed_at DESC NULLS LAST, forecast DESC, is_rainy DESC, valid_end DESC) AS rn
  FROM u) WHERE rn = 1
