-- Incoming rows failing validation, with the first failing check.
SELECT *, CASE WHEN feature1 IS NULL OR feature2 IS NULL OR feature3 IS NULL THEN 'missing_feature'
               ELSE 'non_finite_feature' END AS reason
FROM incoming
WHERE feature1 IS NULL OR feature2 IS NULL OR feature3 IS NULL
   OR NOT isfinite(feature1) OR NOT isfinite(feature2) OR NOT isfinite(feature3)
