-- One row per run and logged metric.
SELECT run_id, model_name, experiment, training_ts, status, e.key AS metric, e.value AS value
FROM runs, unnest(map_entries(metrics)) AS t(e)
