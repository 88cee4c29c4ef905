-- Whole days since each model's production training and whether retraining is due.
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
