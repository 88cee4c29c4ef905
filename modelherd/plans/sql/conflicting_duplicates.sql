-- Observation ids with at least two distinct versions.
WITH versions_of AS (
  SELECT obs_id, model_name, segment, feature1, feature2, feature3, target, event_ts, count(*) AS copies
  FROM observations GROUP BY ALL
)
SELECT obs_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       min(CASE WHEN isfinite(target) THEN target END) AS min_target,
       max(CASE WHEN isfinite(target) THEN target END) AS max_target,
       list_sort(list_distinct(list(model_name))) AS model_names
FROM versions_of GROUP BY obs_id HAVING count(*) >= 2
