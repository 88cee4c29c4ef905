-- Per model in runs: production version, its RMSE and training times, or nulls.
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
