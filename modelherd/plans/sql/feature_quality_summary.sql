-- Per model and numeric column: null, NaN and infinite counts and the finite range.
WITH long AS (
  SELECT model_name, 'feature1' AS column_name, feature1 AS v FROM observations
  UNION ALL SELECT model_name, 'feature2', feature2 FROM observations
  UNION ALL SELECT model_name, 'feature3', feature3 FROM observations
  UNION ALL SELECT model_name, 'target', target FROM observations
)
SELECT model_name, column_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(v))::BIGINT AS n_nan,
       count(*) FILTER (WHERE isinf(v))::BIGINT AS n_infinite,
       min(v) FILTER (WHERE isfinite(v)) AS min_value,
       max(v) FILTER (WHERE isfinite(v)) AS max_value
FROM long GROUP BY model_name, column_name
