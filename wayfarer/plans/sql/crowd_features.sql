-- The ten crowd features of every scored option; leave hour from the appointment's recommendation.
WITH s AS (SELECT * FROM {{scoring_inputs}}),
r AS (SELECT event_id, leave_by FROM {{build_recommendations}}),
f AS (
  SELECT s.option_id,
         coalesce(hour(make_timestamp(epoch_us(r.leave_by) + 28800000000)), s.hour_of_day)::INTEGER AS leave_hour,
         s.day_of_week, s.is_rainy::INTEGER AS is_rainy, s.next_bus_mins, s.next_bus2_mins,
         greatest(0, s.next_bus2_mins - s.next_bus_mins)::INTEGER AS bus_headway_gap,
         coalesce(s.walk_distance_m, 0)::INTEGER AS walk_distance_m, coalesce(s.num_transfers, 0)::INTEGER AS num_transfers,
         coalesce(s.base_duration, 30)::INTEGER AS base_duration
  FROM s LEFT JOIN r ON r.event_id = s.event_id
)
SELECT option_id, leave_hour, day_of_week, is_rainy,
       CASE WHEN leave_hour IN (7, 8, 17, 18, 19) AND day_of_week < 5 THEN 1 ELSE 0 END AS rush_hour,
       next_bus_mins, next_bus2_mins, bus_headway_gap, walk_distance_m, num_transfers, base_duration,
       [leave_hour, day_of_week, is_rainy, CASE WHEN leave_hour IN (7, 8, 17, 18, 19) AND day_of_week < 5 THEN 1 ELSE 0 END,
        next_bus_mins, next_bus2_mins, bus_headway_gap, walk_distance_m, num_transfers, base_duration]::DOUBLE[] AS features
FROM f
