-- Requested model names that match no known model, with the known name they match ignoring case and spaces.
WITH req AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts) = 1),
known AS (SELECT model_name FROM runs UNION SELECT model_name FROM versions),
asked AS (
  SELECT model_name, count(*)::BIGINT AS requests, min(ts) AS first_ts, max(ts) AS last_ts
  FROM req WHERE model_name NOT IN (SELECT model_name FROM known) GROUP BY model_name
), lookup AS (
  SELECT lower(regexp_replace(model_name, '^\s+|\s+$', '', 'g')) AS key, min(model_name) AS suggested_model
  FROM known GROUP BY key
)
SELECT a.model_name, a.requests, a.first_ts, a.last_ts, l.suggested_model
FROM asked a LEFT JOIN lookup l ON l.key = lower(regexp_replace(a.model_name, '^\s+|\s+$', '', 'g'))
