-- Every registered version with coefficients on its model's held-out rows.
WITH valid AS (
  SELECT DISTINCT * FROM observations
  WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3) AND isfinite(target)
), clean AS (
  SELECT obs_id, model_name, nullif(lower(trim(segment, ' ' || chr(9))), '') AS segment,
         feature1, feature2, feature3, target, event_ts,
         ('0x' || substr(md5('42:' || obs_id), 1, 8))::BIGINT / 4294967296 < 0.8 AS is_train
  FROM valid WHERE obs_id IN (SELECT obs_id FROM valid GROUP BY obs_id HAVING count(*) = 1)
), allcoef AS (
  SELECT v.model_name, v.version, v.stage, c.intercept,
         coalesce(c.weights[list_position(c.features, 'feature1')], 0) AS w1,
         coalesce(c.weights[list_position(c.features, 'feature2')], 0) AS w2,
         coalesce(c.weights[list_position(c.features, 'feature3')], 0) AS w3
  FROM versions v JOIN coefficients c ON c.run_id = v.run_id
), e AS (
  SELECT p.model_name, p.version, p.stage, x.target, x.target - (p.intercept + p.w1 * x.feature1 + p.w2 * x.feature2 + p.w3 * x.feature3) AS err
  FROM clean x JOIN allcoef p USING (model_name) WHERE NOT x.is_train
)
SELECT model_name, version, stage, count(*)::BIGINT AS n, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae,
       CASE WHEN var_pop(target) <> 0 THEN 1 - avg(err * err) / var_pop(target) END AS r2
FROM e GROUP BY model_name, version, stage
