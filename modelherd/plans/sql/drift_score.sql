-- One drift score and alert per model.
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
), inc_long AS (
  SELECT model_name, event_ts, 'feature1' AS feature, feature1 AS v FROM incoming
  UNION ALL SELECT model_name, event_ts, 'feature2', feature2 FROM incoming
  UNION ALL SELECT model_name, event_ts, 'feature3', feature3 FROM incoming
), base AS (
  SELECT p.model_name, f.feature, avg(o.v) FILTER (WHERE isfinite(o.v)) AS mb,
         stddev_samp(o.v) FILTER (WHERE isfinite(o.v)) AS sb
  FROM prod p CROSS JOIN feats f
  LEFT JOIN obs_long o ON o.model_name = p.model_name AND o.feature = f.feature AND o.event_ts <= p.cutoff
  GROUP BY p.model_name, f.feature
), cur AS (
  SELECT p.model_name, i.feature, avg(i.v) FILTER (WHERE isfinite(i.v)) AS mc,
         stddev_samp(i.v) FILTER (WHERE isfinite(i.v)) AS sc
  FROM prod p JOIN inc_long i ON i.model_name = p.model_name AND i.event_ts > p.cutoff
  GROUP BY p.model_name, i.feature
), shifts AS (
  SELECT b.model_name,
         CASE WHEN sb IS NOT NULL AND sb <> 0 AND sc IS NOT NULL THEN (abs(mc - mb) / sb + abs(sc - sb) / sb) / 2 END AS drift
  FROM base b LEFT JOIN cur c USING (model_name, feature)
), settings AS (
  SELECT model_name, coalesce(drift_threshold, 0.1) AS drift_threshold FROM monitor_settings
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY updated_ts DESC) = 1
), scored AS (
  SELECT model_name, coalesce(avg(drift), 0.0) AS drift_score, count(drift)::INTEGER AS features_used
  FROM shifts GROUP BY model_name
)
SELECT s.model_name, drift_score, features_used, coalesce(t.drift_threshold, 0.1) AS threshold,
       drift_score > coalesce(t.drift_threshold, 0.1) AS drift
FROM scored s LEFT JOIN settings t USING (model_name)
