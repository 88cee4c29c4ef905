-- Per model and feature: count, mean and sample standard deviation of the finite values.
WITH long AS (
  SELECT model_name, 'feature1' AS feature, feature1 AS v FROM observations
  UNION ALL SELECT model_name, 'feature2', feature2 FROM observations
  UNION ALL SELECT model_name, 'feature3', feature3 FROM observations
)
SELECT model_name, feature, count(v) FILTER (WHERE isfinite(v))::BIGINT AS n,
       avg(v) FILTER (WHERE isfinite(v)) AS mean, stddev_samp(v) FILTER (WHERE isfinite(v)) AS stddev
FROM long GROUP BY model_name, feature
