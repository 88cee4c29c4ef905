-- Every incoming row of models with production coefficients, scored.
WITH prodcoef AS (
  SELECT v.model_name, v.version, c.intercept,
         coalesce(c.weights[list_position(c.features, 'feature1')], 0) AS w1,
         coalesce(c.weights[list_position(c.features, 'feature2')], 0) AS w2,
         coalesce(c.weights[list_position(c.features, 'feature3')], 0) AS w3
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN coefficients c ON c.run_id = v.run_id
)
SELECT x.obs_id, x.model_name, p.version, x.event_ts,
       CASE WHEN isfinite(x.feature1) AND isfinite(x.feature2) AND isfinite(x.feature3) THEN (p.intercept + p.w1 * x.feature1 + p.w2 * x.feature2 + p.w3 * x.feature3) END AS prediction
FROM incoming x JOIN prodcoef p USING (model_name)
