-- Route options after replacing the option set of every refreshed appointment.
WITH it AS (SELECT * FROM {{_route_itineraries}}),
new AS (
  SELECT event_id || '_ROUTE_' || n AS option_id, event_id,
         coalesce(round_even(TRY_CAST(json_extract(it, '$.duration') AS DOUBLE) / 60, 0), 0)::INTEGER AS total_duration_min,
         coalesce(round_even(TRY_CAST(json_extract(it, '$.walkDistance') AS DOUBLE), 0), 0)::INTEGER AS walk_distance_m,
         greatest(0, coalesce(len(list_filter(json_extract(it, '$.legs[*]'),
                   lambda l: coalesce(json_extract_string(l, '$.mode'), '') <> 'WALK' OR json_extract_string(l, '$.mode') IS NULL)), 0) - 1)::INTEGER AS num_transfers,
         coalesce(TRY_CAST(trim(replace(json_extract_string(it, '$.fare'), '$', '')) AS DECIMAL(4,2)), 0)::DECIMAL(4,2) AS fare,
         fetched_at
  FROM it
)
SELECT * FROM route_options WHERE event_id NOT IN (SELECT event_id FROM new)
UNION ALL SELECT * FROM new
