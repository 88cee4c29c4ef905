-- Drift score of each model's incoming rows per UTC event day against its production baseline.
WITH prod AS (
  SELECT v.model_name, r.training_ts AS cutoff
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN runs r ON r.run_id = v.run_id WHERE r.training_ts IS NOT NULL
), feats AS (SELECT * FROM (VALUES ('feature1'), ('feature2'), ('feature3')) f(feature)),
obs_long AS (
  SELECT model_name, event_ts, 'feature1' AS feature, feature1 AS v FROM observations
  UNION ALL SELECT model_name, event_ts, 'feature2', feature2 FROM observations
  UNION ALL SELECT model_name, event_ts, 'feature3', feature3 FROM observations
), inc AS (
  SELECT i.*, CAST(timezone('UTC', i.event_ts) AS DATE) AS day FROM incoming i
  WHERE i.model_name IN (SELECT model_name FROM prod)
), inc_long AS (
  SELECT model_name, day, 'feature1' AS feature, feature1 AS v FROM inc
  UNION ALL SELECT model_name, day, 'feature2', feature2 FROM inc
  UNION ALL SELECT model_name, day, 'feature3', feature3 FROM inc
), base AS (
  SELECT p.model_name, f.feature, avg(o.v) FILTER (WHERE isfinite(o.v)) AS mb,
         stddev_samp(o.v) FILTER (WHERE isfinite(o.v)) AS sb
  FROM prod p CROSS JOIN feats f
  LEFT JOIN obs_long o ON o.model_name = p.model_name AND o.feature = f.feature AND o.event_ts <= p.cutoff
  GROUP BY p.model_name, f.feature
), cur AS (
  SELECT model_name, day, feature, avg(v) FILTER (WHERE isfinite(v)) AS mc,
         stddev_samp(v) FILTER (WHERE isfinite(v)) AS sc
  FROM inc_long GROUP BY model_name, day, feature
), shifts AS (
  SELECT c.model_name, c.day,
         CASE WHEN sb IS NOT NULL AND sb <> 0 AND sc IS NOT NULL THEN (abs(mc - mb) / sb + abs(sc - sb) / sb) / 2 END AS drift
  FROM cur c JOIN base b USING (model_name, feature)
), counts AS (SELECT model_name, day, count(*)::BIGINT AS n_rows FROM inc GROUP BY model_name, day)
SELECT n.model_name, n.day, n.n_rows, coalesce(avg(s.drift), 0.0) AS drift_score,
       count(s.drift)::INTEGER AS features_used
FROM counts n LEFT JOIN shifts s USING (model_name, day)
GROUP BY n.model_name, n.day, n.n_rows
