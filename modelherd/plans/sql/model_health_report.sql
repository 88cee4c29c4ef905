-- One health row per model: production version, age, drift, accuracy, traffic and decision.
WITH pb AS (
WITH prod AS (
  SELECT v.model_name, v.version, v.run_id
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
)
SELECT m.model_name, p.version, p.run_id, r.metrics['rmse'] AS rmse, r.training_ts,
       CASE WHEN regexp_matches(trim(r.tags['training_date']), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
            THEN try_cast(regexp_replace(trim(r.tags['training_date']), '[Zz]$', '') || '+00:00' AS TIMESTAMPTZ)
       END AS trained_at
FROM (SELECT DISTINCT model_name FROM runs) m LEFT JOIN prod p USING (model_name)
LEFT JOIN runs r ON r.run_id = p.run_id
), due AS (
WITH settings AS (
  SELECT model_name, coalesce(drift_threshold, 0.1) AS drift_threshold,
         coalesce(performance_threshold, 0.05) AS performance_threshold,
         coalesce(retrain_interval_days, 7) AS retrain_interval_days
  FROM monitor_settings
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY updated_ts DESC) = 1
), prodrun AS (
  SELECT v.model_name, v.version, v.run_id, r.metrics['rmse'] AS rmse, r.training_ts,
         CASE WHEN regexp_matches(trim(r.tags['training_date']), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
              THEN try_cast(regexp_replace(trim(r.tags['training_date']), '[Zz]$', '') || '+00:00' AS TIMESTAMPTZ)
         END AS trained_at
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  LEFT JOIN runs r ON r.run_id = v.run_id
)
SELECT m.model_name, p.trained_at AS last_trained,
       floor((epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(p.trained_at)) / 86400000000.0)::BIGINT AS age_days,
       coalesce(s.retrain_interval_days, 7)::INTEGER AS interval_days,
       CASE WHEN p.trained_at IS NULL THEN true
            ELSE floor((epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(p.trained_at)) / 86400000000.0)
                 >= coalesce(s.retrain_interval_days, 7) END AS due
FROM (SELECT DISTINCT model_name FROM runs) m LEFT JOIN prodrun p USING (model_name)
LEFT JOIN settings s USING (model_name)
), ds AS (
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
), pdg AS (
WITH prod AS (
  SELECT v.model_name, v.version, r.training_ts AS cutoff, c.features, c.weights, c.intercept
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN runs r ON r.run_id = v.run_id JOIN coefficients c ON c.run_id = v.run_id
  WHERE r.training_ts IS NOT NULL
), w AS (
  SELECT model_name, version, cutoff, intercept,
         coalesce(weights[list_position(features, 'feature1')], 0) AS w1,
         coalesce(weights[list_position(features, 'feature2')], 0) AS w2,
         coalesce(weights[list_position(features, 'feature3')], 0) AS w3
  FROM prod
), e AS (
  SELECT i.model_name, i.target - (w.intercept + w.w1 * i.feature1 + w.w2 * i.feature2 + w.w3 * i.feature3) AS err
  FROM incoming i JOIN w USING (model_name)
  WHERE i.event_ts > w.cutoff AND isfinite(i.feature1) AND isfinite(i.feature2) AND isfinite(i.feature3)
    AND isfinite(i.target)
), recent AS (
  SELECT w.model_name, sqrt(avg(e.err * e.err)) AS recent_rmse FROM w LEFT JOIN e USING (model_name)
  GROUP BY w.model_name
), settings AS (
  SELECT model_name, coalesce(drift_threshold, 0.1) AS drift_threshold,
         coalesce(performance_threshold, 0.05) AS performance_threshold,
         coalesce(retrain_interval_days, 7) AS retrain_interval_days
  FROM monitor_settings
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY updated_ts DESC) = 1
), prodrun AS (
  SELECT v.model_name, v.version, v.run_id, r.metrics['rmse'] AS rmse, r.training_ts,
         CASE WHEN regexp_matches(trim(r.tags['training_date']), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
              THEN try_cast(regexp_replace(trim(r.tags['training_date']), '[Zz]$', '') || '+00:00' AS TIMESTAMPTZ)
         END AS trained_at
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  LEFT JOIN runs r ON r.run_id = v.run_id
), degr AS (
  SELECT m.model_name, p.version AS prod_version, p.rmse AS baseline_rmse, r.recent_rmse,
         coalesce(s.performance_threshold, 0.05) AS threshold
  FROM (SELECT DISTINCT model_name FROM runs) m LEFT JOIN prodrun p USING (model_name)
  LEFT JOIN recent r USING (model_name) LEFT JOIN settings s USING (model_name)
)
SELECT model_name, baseline_rmse, recent_rmse,
       CASE WHEN baseline_rmse <> 0 THEN (recent_rmse - baseline_rmse) / baseline_rmse END AS degradation,
       threshold,
       CASE WHEN prod_version IS NULL THEN true
            WHEN baseline_rmse IS NULL OR recent_rmse IS NULL OR baseline_rmse = 0 OR recent_rmse = 0 THEN false
            ELSE (recent_rmse - baseline_rmse) / baseline_rmse > threshold END AS degraded
FROM degr
), sv AS (
WITH req AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts) = 1), routes1 AS (
  SELECT model_name, target, traffic_percentage,
         sum(traffic_percentage) OVER (PARTITION BY model_name ORDER BY target ROWS UNBOUNDED PRECEDING) AS cum
  FROM routes
), prodv AS (SELECT model_name, max(version) AS v FROM versions WHERE stage = 'Production' GROUP BY model_name),
latestv AS (SELECT model_name, max(version) AS v FROM versions GROUP BY model_name),
rv AS (
  SELECT r.model_name, r.target, r.cum - r.traffic_percentage AS lo, r.cum AS hi,
         CASE WHEN r.target = 'production' THEN p.v
              WHEN r.target = 'latest' THEN l.v
              WHEN regexp_full_match(r.target, '[0-9]+') THEN
                (SELECT max(version) FROM versions v WHERE v.model_name = r.model_name AND v.version = try_cast(r.target AS BIGINT))
         END AS version
  FROM routes1 r LEFT JOIN prodv p USING (model_name) LEFT JOIN latestv l USING (model_name)
), routed AS (
  SELECT q.*, rv.target, rv.version
  FROM (SELECT *, ('0x' || substr(md5('42:' || request_id), 1, 8))::BIGINT / 4294967296 AS u FROM req) q
  LEFT JOIN rv ON rv.model_name = q.model_name AND q.u >= rv.lo / 100.0 AND q.u < rv.hi / 100.0
), vcoef AS (
  SELECT v.model_name, v.version, c.intercept,
         coalesce(c.weights[list_position(c.features, 'feature1')], 0) AS w1,
         coalesce(c.weights[list_position(c.features, 'feature2')], 0) AS w2,
         coalesce(c.weights[list_position(c.features, 'feature3')], 0) AS w3
  FROM versions v JOIN coefficients c ON c.run_id = v.run_id
), withcoef AS (
  SELECT q.*, c.intercept, c.w1, c.w2, c.w3 FROM routed q LEFT JOIN vcoef c USING (model_name, version)
), parsed AS (
  SELECT x.*,
         CASE WHEN json_valid(x.payload) AND json_type(x.payload) = 'OBJECT'
                   AND json_type(x.payload, '$.dataframe_records') = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(x.payload, '$.dataframe_records[*]'),
                                                             lambda r: json_type(r) = 'OBJECT')), true)
              THEN json_extract(x.payload, '$.dataframe_records[*]') END AS recs
  FROM withcoef x
), checked AS (
  SELECT *,
         CASE WHEN recs IS NULL THEN 'bad_json'
              WHEN NOT coalesce(list_bool_and(list_transform(recs, lambda r:
                     coalesce(json_type(r, '$.feature1') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false)
                 AND coalesce(json_type(r, '$.feature2') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false)
                 AND coalesce(json_type(r, '$.feature3') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false))), true)
                THEN 'bad_record'
              WHEN intercept IS NULL THEN 'no_model' END AS error
  FROM parsed
)
SELECT request_id, model_name, ts, CAST(timezone('UTC', ts) AS DATE) AS date, target, version,
       CASE WHEN error IS NULL THEN 'ok' ELSE 'error' END AS status, error,
       CASE WHEN error IS NULL THEN list_transform(recs, lambda r: intercept
         + w1 * json_extract(r, '$.feature1')::DOUBLE + w2 * json_extract(r, '$.feature2')::DOUBLE
         + w3 * json_extract(r, '$.feature3')::DOUBLE) END AS predictions, latency_ms
FROM checked
), dec AS (
WITH dprod AS (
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
  FROM dprod p CROSS JOIN feats f
  LEFT JOIN obs_long o ON o.model_name = p.model_name AND o.feature = f.feature AND o.event_ts <= p.cutoff
  GROUP BY p.model_name, f.feature
), cur AS (
  SELECT p.model_name, i.feature, avg(i.v) FILTER (WHERE isfinite(i.v)) AS mc,
         stddev_samp(i.v) FILTER (WHERE isfinite(i.v)) AS sc
  FROM dprod p JOIN inc_long i ON i.model_name = p.model_name AND i.event_ts > p.cutoff
  GROUP BY p.model_name, i.feature
), shifts AS (
  SELECT b.model_name,
         CASE WHEN sb IS NOT NULL AND sb <> 0 AND sc IS NOT NULL THEN (abs(mc - mb) / sb + abs(sc - sb) / sb) / 2 END AS drift
  FROM base b LEFT JOIN cur c USING (model_name, feature)
), settings AS (
  SELECT model_name, coalesce(drift_threshold, 0.1) AS drift_threshold,
         coalesce(performance_threshold, 0.05) AS performance_threshold,
         coalesce(retrain_interval_days, 7) AS retrain_interval_days
  FROM monitor_settings
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY updated_ts DESC) = 1
), driftrows AS (
  SELECT s.model_name, coalesce(avg(drift), 0.0) > coalesce(any_value(t.drift_threshold), 0.1) AS drift
  FROM shifts s LEFT JOIN settings t USING (model_name) GROUP BY s.model_name
), prod AS (
  SELECT v.model_name, v.version, r.training_ts AS cutoff, c.features, c.weights, c.intercept
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN runs r ON r.run_id = v.run_id JOIN coefficients c ON c.run_id = v.run_id
  WHERE r.training_ts IS NOT NULL
), w AS (
  SELECT model_name, version, cutoff, intercept,
         coalesce(weights[list_position(features, 'feature1')], 0) AS w1,
         coalesce(weights[list_position(features, 'feature2')], 0) AS w2,
         coalesce(weights[list_position(features, 'feature3')], 0) AS w3
  FROM prod
), e AS (
  SELECT i.model_name, i.target - (w.intercept + w.w1 * i.feature1 + w.w2 * i.feature2 + w.w3 * i.feature3) AS err
  FROM incoming i JOIN w USING (model_name)
  WHERE i.event_ts > w.cutoff AND isfinite(i.feature1) AND isfinite(i.feature2) AND isfinite(i.feature3)
    AND isfinite(i.target)
), recent AS (
  SELECT w.model_name, sqrt(avg(e.err * e.err)) AS recent_rmse FROM w LEFT JOIN e USING (model_name)
  GROUP BY w.model_name
), prodrun AS (
  SELECT v.model_name, v.version, v.run_id, r.metrics['rmse'] AS rmse, r.training_ts,
         CASE WHEN regexp_matches(trim(r.tags['training_date']), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
              THEN try_cast(regexp_replace(trim(r.tags['training_date']), '[Zz]$', '') || '+00:00' AS TIMESTAMPTZ)
         END AS trained_at
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  LEFT JOIN runs r ON r.run_id = v.run_id
), degr AS (
  SELECT m.model_name, p.version AS prod_version, p.rmse AS baseline_rmse, r.recent_rmse,
         coalesce(s.performance_threshold, 0.05) AS threshold
  FROM (SELECT DISTINCT model_name FROM runs) m LEFT JOIN prodrun p USING (model_name)
  LEFT JOIN recent r USING (model_name) LEFT JOIN settings s USING (model_name)
), newdata AS (
  SELECT i.model_name, count(*) FILTER (WHERE p.training_ts IS NULL OR i.event_ts > p.training_ts) > 0 AS has_new_data
  FROM incoming i LEFT JOIN prodrun p USING (model_name) GROUP BY i.model_name
), sig AS (
  SELECT d.model_name, coalesce(n.has_new_data, false) AS has_new_data, coalesce(r.drift, false) AS drift,
         CASE WHEN d.prod_version IS NULL THEN true
              WHEN d.baseline_rmse IS NULL OR d.recent_rmse IS NULL OR d.baseline_rmse = 0 OR d.recent_rmse = 0 THEN false
              ELSE (d.recent_rmse - d.baseline_rmse) / d.baseline_rmse > d.threshold END AS degraded,
         CASE WHEN p.trained_at IS NULL THEN true
              ELSE floor((epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(p.trained_at)) / 86400000000.0)
                   >= coalesce(st.retrain_interval_days, 7) END AS due
  FROM degr d LEFT JOIN newdata n USING (model_name) LEFT JOIN driftrows r USING (model_name)
  LEFT JOIN prodrun p USING (model_name) LEFT JOIN settings st USING (model_name)
)
SELECT model_name, has_new_data, drift, degraded, due, has_new_data AND (drift OR degraded OR due) AS retrain,
       list_filter(['drift', 'degradation', 'schedule'],
                   lambda x, i: [drift, degraded, due][i]) AS reasons
FROM sig
), traffic AS (
  SELECT model_name, count(*) AS requests, count(*) FILTER (WHERE status = 'error') AS errors FROM sv GROUP BY model_name
)
SELECT m.model_name, pb.version AS production_version, due.age_days, ds.drift_score, pdg.degraded,
       coalesce(t.requests, 0)::BIGINT AS requests,
       CASE WHEN coalesce(t.requests, 0) > 0 THEN t.errors / t.requests END AS error_rate, dec.retrain
FROM (SELECT DISTINCT model_name FROM runs) m
LEFT JOIN pb USING (model_name) LEFT JOIN due USING (model_name) LEFT JOIN ds USING (model_name)
LEFT JOIN pdg USING (model_name) LEFT JOIN traffic t USING (model_name) LEFT JOIN dec USING (model_name)
