-- Walking minutes per option.
SELECT o.option_id, coalesce(sum(l.duration_min) FILTER (WHERE l.mode = 'WALK'), 0)::BIGINT AS walk_min
FROM route_options o LEFT JOIN route_legs l ON l.option_id = o.option_id
GROUP BY o.option_id
