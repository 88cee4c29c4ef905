-- Feature arrays of rows without a null or NaN feature (infinities kept).
SELECT obs_id, model_name, [feature1, feature2, feature3] AS features
FROM observations
WHERE feature1 IS NOT NULL AND feature2 IS NOT NULL AND feature3 IS NOT NULL
  AND NOT isnan(feature1) AND NOT isnan(feature2) AND NOT isnan(feature3)
