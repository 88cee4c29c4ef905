-- Newest unstaged version against production on the same held-out rows.
WITH valid AS (
  SELECT DISTINCT * FROM observations
  WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3) AND isfinite(target)
), clean AS (
  SELECT obs_id, model_name, nullif(lower(trim(segment, ' ' || chr(9))), '') AS segment,
         feature1, feature2, feature3, target, event_ts,
         ('0x' || substr(md5('42:' || obs_id), 1, 8))::BIGINT / 4294967296 < 0.8 AS is_train
  FROM valid WHERE obs_id IN (SELECT obs_id FROM valid GROUP BY obs_id HAVING count(*) = 1)
), withcoef AS (
  SELECT v.model_name, v.version, v.stage, c.intercept,
         coalesce(c.weights[list_position(c.features, 'feature1')], 0) AS w1,
         coalesce(c.weights[list_position(c.features, 'feature2')], 0) AS w2,
         coalesce(c.weights[list_position(c.features, 'feature3')], 0) AS w3
  FROM versions v JOIN coefficients c ON c.run_id = v.run_id
), roles AS (
  SELECT 'challenger' AS role, * FROM withcoef WHERE stage = 'None'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
  UNION ALL
  SELECT 'champion' AS role, * FROM withcoef WHERE stage = 'Production'
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
), scored AS (
  SELECT p.model_name, p.role, p.version, count(*)::BIGINT AS n, sqrt(avg((x.target - (p.intercept + p.w1 * x.feature1 + p.w2 * x.feature2 + p.w3 * x.feature3)) ^ 2)) AS rmse
  FROM clean x JOIN roles p USING (model_name) WHERE NOT x.is_train GROUP BY p.model_name, p.role, p.version
)
SELECT ch.model_name, ch.version AS challenger_version, cp.version AS champion_version, ch.n,
       ch.rmse AS challenger_rmse, cp.rmse AS champion_rmse,
       cp.version IS NULL OR ch.rmse < cp.rmse AS promote
FROM (SELECT * FROM scored WHERE role = 'challenger') ch
LEFT JOIN (SELECT * FROM scored WHERE role = 'champion') cp USING (model_name)
