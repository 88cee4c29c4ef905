-- Should each model's newest unstaged version replace production, by recorded RMSE.
WITH cand AS (
  SELECT model_name, max(version) AS candidate_version, arg_max(run_id, version) AS run_id
  FROM versions WHERE stage = 'None' GROUP BY model_name
), inc AS (
  SELECT model_name, max(version) AS incumbent_version, arg_max(run_id, version) AS run_id
  FROM versions WHERE stage = 'Production' GROUP BY model_name
)
SELECT c.model_name, c.candidate_version, rc.metrics['rmse'] AS candidate_rmse,
       i.incumbent_version, ri.metrics['rmse'] AS incumbent_rmse,
       i.incumbent_version IS NULL
         OR coalesce(rc.metrics['rmse'], 'inf'::DOUBLE) < coalesce(ri.metrics['rmse'], 'inf'::DOUBLE) AS promote
FROM cand c LEFT JOIN runs rc ON rc.run_id = c.run_id
LEFT JOIN inc i ON i.model_name = c.model_name LEFT JOIN runs ri ON ri.run_id = i.run_id
