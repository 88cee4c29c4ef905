-- Highest version of every model in every stage, with its run.
SELECT model_name, stage, max(version) AS version, arg_max(run_id, version) AS run_id
FROM versions GROUP BY model_name, stage
