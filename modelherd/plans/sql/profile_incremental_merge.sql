-- Profile of the union of observations and incoming rows.
WITH both_rows AS (
  SELECT model_name, feature1, feature2, feature3 FROM observations
  UNION ALL SELECT model_name, feature1, feature2, feature3 FROM incoming
), long AS (
  SELECT model_name, 'feature1' AS feature, feature1 AS v FROM both_rows
  UNION ALL SELECT model_name, 'feature2', feature2 FROM both_rows
  UNION ALL SELECT model_name, 'feature3', feature3 FROM both_rows
)
SELECT model_name, feature, count(v) FILTER (WHERE isfinite(v))::BIGINT AS n,
       avg(v) FILTER (WHERE isfinite(v)) AS mean, stddev_samp(v) FILTER (WHERE isfinite(v)) AS stddev
FROM long GROUP BY model_name, feature
