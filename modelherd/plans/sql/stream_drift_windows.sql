-- Drift per model and UTC event day of on-time new rows against the production baseline.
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
), cur_rows AS (
  SELECT i.*, floor(epoch_us(i.event_ts) / 86400000000)::BIGINT AS day_no
  FROM incoming i JOIN prod p USING (model_name)
  WHERE i.event_ts > p.cutoff AND epoch_us(i.arrived_ts) - epoch_us(i.event_ts) <= 86400000000
), inc_long AS (
  SELECT model_name, day_no, 'feature1' AS feature, feature1 AS v FROM cur_rows
  UNION ALL SELECT model_name, day_no, 'feature2', feature2 FROM cur_rows
  UNION ALL SELECT model_name, day_no, 'feature3', feature3 FROM cur_rows
), base AS (
  SELECT p.model_name, f.feature, avg(o.v) FILTER (WHERE isfinite(o.v)) AS mb,
         stddev_samp(o.v) FILTER (WHERE isfinite(o.v)) AS sb
  FROM prod p CROSS JOIN feats f
  LEFT JOIN obs_long o ON o.model_name = p.model_name AND o.feature = f.feature AND o.event_ts <= p.cutoff
  GROUP BY p.model_name, f.feature
), cur AS (
  SELECT model_name, day_no, feature, avg(v) FILTER (WHERE isfinite(v)) AS mc,
         stddev_samp(v) FILTER (WHERE isfinite(v)) AS sc
  FROM inc_long GROUP BY model_name, day_no, feature
), shifts AS (
  SELECT c.model_name, c.day_no,
         CASE WHEN sb IS NOT NULL AND sb <> 0 AND sc IS NOT NULL THEN (abs(mc - mb) / sb + abs(sc - sb) / sb) / 2 END AS drift
  FROM cur c JOIN base b USING (model_name, feature)
), counts AS (SELECT model_name, day_no, count(*)::BIGINT AS n_rows FROM cur_rows GROUP BY model_name, day_no),
scored AS (
  SELECT n.model_name, n.day_no, n.n_rows, coalesce(avg(s.drift), 0.0) AS drift_score,
         count(s.drift)::INTEGER AS features_used
  FROM counts n LEFT JOIN shifts s USING (model_name, day_no) GROUP BY n.model_name, n.day_no, n.n_rows
)
SELECT model_name, make_timestamptz(day_no * 86400000000) AS window_start,
       make_timestamptz((day_no + 1) * 86400000000) AS window_end, n_rows, drift_score, features_used,
       drift_score > 0.1 AS drift
FROM scored
