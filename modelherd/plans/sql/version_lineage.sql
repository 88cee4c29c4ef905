-- Per registered version: run facts, penalty settings, recorded accuracy and stored coefficients.
SELECT v.model_name, v.version, v.stage, v.stage_ts, v.run_id, r.training_ts, r.status,
       r.tags['model_type'] AS model_type, r.tags['data_source'] AS data_source,
       try_cast(r.params['regParam'] AS DOUBLE) AS reg_param,
       try_cast(r.params['elasticNetParam'] AS DOUBLE) AS elastic_net_param,
       r.metrics['rmse'] AS rmse, r.metrics['r2'] AS r2, r.metrics['mae'] AS mae,
       v.run_id IN (SELECT run_id FROM coefficients) AS has_coefficients
FROM versions v LEFT JOIN runs r ON r.run_id = v.run_id
