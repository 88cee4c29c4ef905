-- Per model and UTC day of the served log: requests, successes and each kind of error.
WITH served AS (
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
), vcoef AS (
  SELECT v.model_name, v.version, c.intercept,
         coalesce(c.weights[list_position(c.features, 'feature1')], 0) AS w1,
         coalesce(c.weights[list_position(c.features, 'feature2')], 0) AS w2,
         coalesce(c.weights[list_position(c.features, 'feature3')], 0) AS w3
  FROM versions v JOIN coefficients c ON c.run_id = v.run_id
), withcoef AS (
  SELECT q.*, c.intercept, c.w1, c.w2, c.w3 FROM routed q LEFT JOIN vcoef c USING (model_name, version)
), parsed AS (
  SELECT x.*,
         CASE WHEN json_valid(x.payload) AND json_type(x.payload) = 'OBJECT'
                   AND json_type(x.payload, '$.dataframe_records') = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(x.payload, '$.dataframe_records[*]'),
                                                             lambda r: json_type(r) = 'OBJECT')), true)
              THEN json_extract(x.payload, '$.dataframe_records[*]') END AS recs
  FROM withcoef x
), checked AS (
  SELECT *,
         CASE WHEN recs IS NULL THEN 'bad_json'
              WHEN NOT coalesce(list_bool_and(list_transform(recs, lambda r:
                     coalesce(json_type(r, '$.feature1') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false)
                 AND coalesce(json_type(r, '$.feature2') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false)
                 AND coalesce(json_type(r, '$.feature3') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT'), false))), true)
                THEN 'bad_record'
              WHEN intercept IS NULL THEN 'no_model' END AS error
  FROM parsed
)
SELECT request_id, model_name, ts, CAST(timezone('UTC', ts) AS DATE) AS date, target, version,
       CASE WHEN error IS NULL THEN 'ok' ELSE 'error' END AS status, error,
       CASE WHEN error IS NULL THEN list_transform(recs, lambda r: intercept
         + w1 * json_extract(r, '$.feature1')::DOUBLE + w2 * json_extract(r, '$.feature2')::DOUBLE
         + w3 * json_extract(r, '$.feature3')::DOUBLE) END AS predictions, latency_ms
FROM checked
)
SELECT model_name, date, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok,
       count(*) FILTER (WHERE error = 'bad_json')::BIGINT AS bad_json,
       count(*) FILTER (WHERE error = 'bad_record')::BIGINT AS bad_record,
       count(*) FILTER (WHERE error = 'no_model')::BIGINT AS no_model
FROM served GROUP BY model_name, date
