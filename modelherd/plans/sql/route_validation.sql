-- Problems in each model's routes that would block a deployment.
WITH per_model AS (
  SELECT r.model_name, sum(traffic_percentage)::BIGINT AS total_percentage,
         bool_or(target NOT IN ('production', 'latest') AND NOT regexp_full_match(target, '[0-9]+')) AS bad_target,
         bool_or(regexp_full_match(target, '[0-9]+') AND NOT EXISTS (
             SELECT 1 FROM versions v WHERE v.model_name = r.model_name AND v.version = try_cast(r.target AS BIGINT))) AS unknown_version,
         bool_or(target = 'production') AS wants_production, bool_or(target = 'latest') AS wants_latest
  FROM routes r GROUP BY r.model_name
), flags AS (
  SELECT p.*,
         p.wants_production AND p.model_name NOT IN (SELECT model_name FROM versions WHERE stage = 'Production') AS no_production,
         p.wants_latest AND p.model_name NOT IN (SELECT model_name FROM versions) AS no_versions
  FROM per_model p
), probs AS (
  SELECT model_name, total_percentage,
         list_filter(['sum_not_100', 'bad_target', 'unknown_version', 'no_production', 'no_versions'], lambda x, i: [
           total_percentage <> 100, bad_target, unknown_version, no_production, no_versions][i]) AS problems
  FROM flags
)
SELECT model_name, total_percentage, problems, len(problems) = 0 AS ok FROM probs
