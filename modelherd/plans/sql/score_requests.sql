-- Predictions for every record of every distinct request, or why it failed.
WITH req AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts) = 1), vcoef AS (
  SELECT v.model_name, v.version, c.intercept,
         coalesce(c.weights[list_position(c.features, 'feature1')], 0) AS w1,
         coalesce(c.weights[list_position(c.features, 'feature2')], 0) AS w2,
         coalesce(c.weights[list_position(c.features, 'feature3')], 0) AS w3
  FROM versions v JOIN coefficients c ON c.run_id = v.run_id
), prodv AS (SELECT model_name, max(version) AS version FROM versions WHERE stage = 'Production' GROUP BY model_name),
withcoef AS (
  SELECT q.*, c.version, c.intercept, c.w1, c.w2, c.w3
  FROM req q LEFT JOIN (SELECT vc.* FROM vcoef vc JOIN prodv USING (model_name, version)) c USING (model_name)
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
SELECT request_id, model_name, version, CASE WHEN error IS NULL THEN 'ok' ELSE 'error' END AS status, error,
       CASE WHEN error IS NULL THEN list_transform(recs, lambda r: intercept
         + w1 * json_extract(r, '$.feature1')::DOUBLE + w2 * json_extract(r, '$.feature2')::DOUBLE
         + w3 * json_extract(r, '$.feature3')::DOUBLE) END AS predictions
FROM checked
