-- The other options of each next appointment by planned duration.
SELECT r.event_id,
       CAST(row_number() OVER (PARTITION BY r.event_id ORDER BY r.total_duration_min, r.option_id) AS INTEGER) AS alt_pos,
       r.option_id, r.total_duration_min, r.walk_distance_m, r.num_transfers, r.fare
FROM {{enriched_routes}} r
WHERE r.route_rank > 1 AND r.event_id IN (SELECT event_id FROM {{best_routes}})
