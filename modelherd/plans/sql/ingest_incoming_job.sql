-- Per landing file: rows, quarantined, duplicates, superseded and applied counts.
WITH good AS (
  SELECT * FROM incoming WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3)
), best_ts AS (SELECT obs_id, max(arrived_ts) AS bts FROM good GROUP BY obs_id),
best AS (
  SELECT g.obs_id, b.bts, max(g.target) AS btarget
  FROM good g JOIN best_ts b ON g.obs_id = b.obs_id AND g.arrived_ts = b.bts GROUP BY g.obs_id, b.bts
), distinct_good AS (SELECT *, count(*) AS copies FROM good GROUP BY ALL),
marked AS (
  SELECT d.source_file, d.copies,
         d.arrived_ts < b.bts OR (d.arrived_ts = b.bts AND b.btarget IS NOT NULL
                                  AND (d.target IS NULL OR d.target < b.btarget)) AS superseded
  FROM distinct_good d JOIN best b USING (obs_id)
), per_file AS (
  SELECT source_file, sum(copies) AS good, count(*) AS distinct_good, count(*) FILTER (WHERE superseded) AS superseded
  FROM marked GROUP BY source_file
), totals AS (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE NOT coalesce(isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3), false)) AS quarantined
  FROM incoming GROUP BY source_file
)
SELECT t.source_file, t.rows::BIGINT AS rows, t.quarantined::BIGINT AS quarantined,
       (coalesce(p.good, 0) - coalesce(p.distinct_good, 0))::BIGINT AS duplicates,
       coalesce(p.superseded, 0)::BIGINT AS superseded,
       (coalesce(p.distinct_good, 0) - coalesce(p.superseded, 0))::BIGINT AS applied
FROM totals t LEFT JOIN per_file p USING (source_file)
