-- Settings in force per model: its newest row with defaults for nulls.
SELECT model_name, updated_ts,
       coalesce(retrain_interval_days, 7)::INTEGER AS retrain_interval_days,
       coalesce(drift_threshold, 0.1) AS drift_threshold,
       coalesce(performance_threshold, 0.05) AS performance_threshold,
       coalesce(features, ['feature1', 'feature2', 'feature3']) AS features,
       label, lower(regexp_replace(output_format, '^\s+|\s+$', '', 'g')) AS output_format, enabled
FROM monitor_settings
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY updated_ts DESC) = 1
