-- Valid observations, exact copies collapsed, ids with disagreeing copies dropped, segment normalised.
WITH valid AS (
  SELECT DISTINCT * FROM observations
  WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3) AND isfinite(target)
), single AS (
  SELECT obs_id FROM valid GROUP BY obs_id HAVING count(*) = 1
)
SELECT obs_id, model_name, nullif(lower(trim(segment, ' ' || chr(9))), '') AS segment,
       feature1, feature2, feature3, target, event_ts
FROM valid WHERE obs_id IN (SELECT obs_id FROM single)
