-- The metadata line of every training run.
SELECT run_id, model_name, strftime(timezone('UTC', training_ts), '%Y-%m-%dT%H:%M:%S.%f') AS training_timestamp,
       tags['model_type'] AS model_type, features
FROM runs WHERE training_ts IS NOT NULL
