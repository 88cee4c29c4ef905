-- Least-squares coefficients of every model on its clean training rows (Cramer's rule).
WITH valid AS (
  SELECT DISTINCT * FROM observations
  WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3) AND isfinite(target)
), clean AS (
  SELECT obs_id, model_name, nullif(lower(trim(segment, ' ' || chr(9))), '') AS segment,
         feature1, feature2, feature3, target, event_ts,
         ('0x' || substr(md5('42:' || obs_id), 1, 8))::BIGINT / 4294967296 < 0.8 AS is_train
  FROM valid WHERE obs_id IN (SELECT obs_id FROM valid GROUP BY obs_id HAVING count(*) = 1)
), mom AS (
  SELECT model_name, count(*) AS n,
         avg(feature1) AS m1, avg(feature2) AS m2, avg(feature3) AS m3, avg(target) AS my,
         covar_pop(feature1, feature1) AS a11, covar_pop(feature1, feature2) AS a12, covar_pop(feature1, feature3) AS a13,
         covar_pop(feature2, feature2) AS a22, covar_pop(feature2, feature3) AS a23, covar_pop(feature3, feature3) AS a33,
         covar_pop(feature1, target) AS b1, covar_pop(feature2, target) AS b2, covar_pop(feature3, target) AS b3
  FROM clean WHERE is_train GROUP BY model_name HAVING count(*) >= 4
), det AS (
  SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS d,
         b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3) AS d1,
         a11 * (b2 * a33 - b3 * a23) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13) AS d2,
         a11 * (a22 * b3 - a23 * b2) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13) AS d3
  FROM mom
), fit AS (
  SELECT model_name, d1 / d AS w1, d2 / d AS w2, d3 / d AS w3,
         my - (d1 / d) * m1 - (d2 / d) * m2 - (d3 / d) * m3 AS intercept
  FROM det WHERE abs(d) > 1e-12 * a11 * a22 * a33
)
SELECT model_name, term, coefficient FROM fit
UNPIVOT (coefficient FOR term IN (intercept, w1 AS 'feature1', w2 AS 'feature2', w3 AS 'feature3'))
