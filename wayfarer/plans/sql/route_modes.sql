-- Mode summary per option.
WITH g AS (
  SELECT option_id, bool_or(mode = 'MRT') AS m, bool_or(mode = 'LRT') AS l, bool_or(mode = 'BUS') AS b,
         bool_and(mode = 'WALK') AS is_walk_only
  FROM route_legs GROUP BY option_id
), r AS (
  SELECT *, CASE WHEN m AND l THEN 'MRT and LRT' WHEN m THEN 'MRT' WHEN l THEN 'LRT' END AS rail FROM g
)
SELECT option_id,
       CASE WHEN rail IS NOT NULL AND b THEN 'Bus + ' || rail WHEN rail IS NOT NULL THEN rail
            WHEN b THEN 'Direct Bus' ELSE 'Walk' END AS mode_label,
       CASE WHEN m AND l THEN 'MRT/LRT' WHEN m THEN 'MRT' WHEN l THEN 'LRT' END AS rail_label,
       is_walk_only
FROM r
