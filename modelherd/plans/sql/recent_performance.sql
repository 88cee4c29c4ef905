-- RMSE of each production model on labelled rows newer than its training.
WITH prod AS (
  SELECT v.model_name, v.version, r.training_ts AS cutoff, c.features, c.weights, c.intercept
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN runs r ON r.run_id = v.run_id JOIN coefficients c ON c.run_id = v.run_id
  WHERE r.training_ts IS NOT NULL
), w AS (
  SELECT model_name, version, cutoff, intercept,
         coalesce(weights[list_position(features, 'feature1')], 0) AS w1,
         coalesce(weights[list_position(features, 'feature2')], 0) AS w2,
         coalesce(weights[list_position(features, 'feature3')], 0) AS w3
  FROM prod
), e AS (
  SELECT i.model_name, i.target - (w.intercept + w.w1 * i.feature1 + w.w2 * i.feature2 + w.w3 * i.feature3) AS err
  FROM incoming i JOIN w USING (model_name)
  WHERE i.event_ts > w.cutoff AND isfinite(i.feature1) AND isfinite(i.feature2) AND isfinite(i.feature3)
    AND isfinite(i.target)
)
SELECT w.model_name, w.version, count(e.err)::BIGINT AS n, sqrt(avg(e.err * e.err)) AS recent_rmse
FROM w LEFT JOIN e USING (model_name) GROUP BY w.model_name, w.version
