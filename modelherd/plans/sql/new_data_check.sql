-- Per model in incoming: number of new rows and whether there are any.
WITH prod AS (
  SELECT v.model_name, r.training_ts AS cutoff
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  LEFT JOIN runs r ON r.run_id = v.run_id
)
SELECT model_name, new_rows, new_rows > 0 AS has_new_data
FROM (SELECT i.model_name, count(*) FILTER (WHERE p.cutoff IS NULL OR i.event_ts > p.cutoff)::BIGINT AS new_rows
      FROM incoming i LEFT JOIN prod p USING (model_name) GROUP BY i.model_name)
