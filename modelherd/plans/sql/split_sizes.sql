-- Per model: clean rows and the sizes of the keyed train and test splits.
WITH valid AS (
  SELECT DISTINCT * FROM observations
  WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3) AND isfinite(target)
), clean AS (
  SELECT * FROM valid WHERE obs_id IN (SELECT obs_id FROM valid GROUP BY obs_id HAVING count(*) = 1)
), sized AS (
  SELECT model_name, count(*) AS n,
         count(*) FILTER (WHERE ('0x' || substr(md5('42:' || obs_id), 1, 8))::BIGINT / 4294967296 < 0.8) AS n_train
  FROM clean GROUP BY model_name
)
SELECT m.model_name, coalesce(n, 0)::BIGINT AS dataset_size, coalesce(n_train, 0)::BIGINT AS train_size,
       (coalesce(n, 0) - coalesce(n_train, 0))::BIGINT AS test_size
FROM (SELECT DISTINCT model_name FROM observations) m LEFT JOIN sized USING (model_name)
