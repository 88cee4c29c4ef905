-- Profile of each production model's training-time rows.
WITH prod AS (
  SELECT v.model_name, v.run_id, r.training_ts AS cutoff
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN runs r ON r.run_id = v.run_id WHERE r.training_ts IS NOT NULL
), feats AS (SELECT * FROM (VALUES ('feature1'), ('feature2'), ('feature3')) f(feature)),
obs_long AS (
  SELECT model_name, event_ts, 'feature1' AS feature, feature1 AS v FROM observations
  UNION ALL SELECT model_name, event_ts, 'feature2', feature2 FROM observations
  UNION ALL SELECT model_name, event_ts, 'feature3', feature3 FROM observations
)
SELECT p.model_name, p.run_id, f.feature, count(o.v) FILTER (WHERE isfinite(o.v))::BIGINT AS n,
       avg(o.v) FILTER (WHERE isfinite(o.v)) AS mean, stddev_samp(o.v) FILTER (WHERE isfinite(o.v)) AS stddev
FROM prod p CROSS JOIN feats f
LEFT JOIN obs_long o ON o.model_name = p.model_name AND o.feature = f.feature AND o.event_ts <= p.cutoff
GROUP BY p.model_name, p.run_id, f.feature
