-- Stored models with weights aligned to feature names and their registry version.
WITH reg AS (
  SELECT run_id, max(version) AS version, arg_max(model_name, version) AS model_name,
         arg_max(stage, version) AS stage
  FROM versions GROUP BY run_id
)
SELECT c.run_id, r.model_name, r.version, r.stage,
       c.weights[nullif(list_position(c.features, 'feature1'), 0)] AS w_feature1,
       c.weights[nullif(list_position(c.features, 'feature2'), 0)] AS w_feature2,
       c.weights[nullif(list_position(c.features, 'feature3'), 0)] AS w_feature3,
       c.intercept
FROM coefficients c LEFT JOIN reg r USING (run_id)
