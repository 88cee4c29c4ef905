-- Rows that landed after the production training but describe earlier events.
WITH prod AS (
  SELECT v.model_name, r.training_ts AS cutoff
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN runs r ON r.run_id = v.run_id
  WHERE r.training_ts IS NOT NULL
)
SELECT i.model_name, count(*)::BIGINT AS late_rows, min(i.event_ts) AS earliest_event_ts,
       max((epoch_us(i.arrived_ts) - epoch_us(i.event_ts)) / 3600000000.0) AS max_delay_hours
FROM incoming i JOIN prod p USING (model_name)
WHERE i.arrived_ts > p.cutoff AND i.event_ts <= p.cutoff
GROUP BY i.model_name
