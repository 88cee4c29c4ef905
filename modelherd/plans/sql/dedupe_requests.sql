-- The request log without captured copies and client retries.
WITH req AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts) = 1)
SELECT request_id, client_request_id, model_name, ts, latency_ms, payload FROM req WHERE client_request_id IS NULL
UNION ALL
SELECT request_id, client_request_id, model_name, ts, latency_ms, payload FROM (
  SELECT * FROM req WHERE client_request_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_request_id ORDER BY ts, request_id) = 1)
