-- Per model, the finished run with the lowest RMSE and its version if registered.
WITH considered AS (
  SELECT model_name, run_id, metrics['rmse'] AS rmse, training_ts FROM runs
  WHERE status = 'FINISHED' AND training_ts IS NOT NULL AND metrics['rmse'] IS NOT NULL
    AND NOT isnan(metrics['rmse'])
), best AS (
  SELECT * FROM considered
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY rmse, training_ts, run_id) = 1
)
SELECT b.model_name, b.run_id, b.rmse, b.training_ts, v.version
FROM best b LEFT JOIN (SELECT run_id, max(version) AS version FROM versions GROUP BY run_id) v USING (run_id)
