-- Per production model, its 100 clean rows with the smallest obs_id and their predictions.
WITH valid AS (
  SELECT DISTINCT * FROM observations
  WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3) AND isfinite(target)
), clean AS (
  SELECT obs_id, model_name, nullif(lower(trim(segment, ' ' || chr(9))), '') AS segment,
         feature1, feature2, feature3, target, event_ts,
         ('0x' || substr(md5('42:' || obs_id), 1, 8))::BIGINT / 4294967296 < 0.8 AS is_train
  FROM valid WHERE obs_id IN (SELECT obs_id FROM valid GROUP BY obs_id HAVING count(*) = 1)
), prodcoef AS (
  SELECT v.model_name, v.version, c.intercept,
         coalesce(c.weights[list_position(c.features, 'feature1')], 0) AS w1,
         coalesce(c.weights[list_position(c.features, 'feature2')], 0) AS w2,
         coalesce(c.weights[list_position(c.features, 'feature3')], 0) AS w3
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN coefficients c ON c.run_id = v.run_id
)
SELECT x.model_name, x.obs_id, x.feature1, x.feature2, x.feature3, (p.intercept + p.w1 * x.feature1 + p.w2 * x.feature2 + p.w3 * x.feature3) AS prediction
FROM clean x JOIN prodcoef p USING (model_name)
QUALIFY row_number() OVER (PARTITION BY x.model_name ORDER BY x.obs_id) <= 100
