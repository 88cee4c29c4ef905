-- Next version numbers, in stage 'None', for finished training runs not yet registered.
WITH cands AS (
  SELECT model_name, run_id, training_ts FROM runs
  WHERE status = 'FINISHED' AND training_ts IS NOT NULL AND run_id NOT IN (SELECT run_id FROM versions)
), top AS (SELECT model_name, max(version) AS top FROM versions GROUP BY model_name)
SELECT c.model_name,
       (coalesce(t.top, 0) + row_number() OVER (PARTITION BY c.model_name ORDER BY c.training_ts, c.run_id))::BIGINT AS version,
       c.run_id, 'None' AS stage
FROM cands c LEFT JOIN top t USING (model_name)
