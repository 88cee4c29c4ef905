-- Incoming rows newer than their model's production training, or all rows without one.
WITH prod AS (
  SELECT v.model_name, r.training_ts AS cutoff
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  LEFT JOIN runs r ON r.run_id = v.run_id
)
SELECT i.* FROM incoming i LEFT JOIN prod p USING (model_name)
WHERE p.cutoff IS NULL OR i.event_ts > p.cutoff
