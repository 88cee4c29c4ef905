-- Route and version of every distinct request by its model's traffic split.
WITH req AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts) = 1), routes1 AS (
  SELECT model_name, target, traffic_percentage,
         sum(traffic_percentage) OVER (PARTITION BY model_name ORDER BY target ROWS UNBOUNDED PRECEDING) AS cum
  FROM routes
), prodv AS (SELECT model_name, max(version) AS v FROM versions WHERE stage = 'Production' GROUP BY model_name),
latestv AS (SELECT model_name, max(version) AS v FROM versions GROUP BY model_name),
rv AS (
  SELECT r.model_name, r.target, r.cum - r.traffic_percentage AS lo, r.cum AS hi,
         CASE WHEN r.target = 'production' THEN p.v
              WHEN r.target = 'latest' THEN l.v
              WHEN regexp_full_match(r.target, '[0-9]+') THEN
                (SELECT max(version) FROM versions v WHERE v.model_name = r.model_name AND v.version = try_cast(r.target AS BIGINT))
         END AS version
  FROM routes1 r LEFT JOIN prodv p USING (model_name) LEFT JOIN latestv l USING (model_name)
), routed AS (
  SELECT q.*, rv.target, rv.version
  FROM (SELECT *, ('0x' || substr(md5('42:' || request_id), 1, 8))::BIGINT / 4294967296 AS u FROM req) q
  LEFT JOIN rv ON rv.model_name = q.model_name AND q.u >= rv.lo / 100.0 AND q.u < rv.hi / 100.0
)
SELECT request_id, model_name, target, version FROM routed
