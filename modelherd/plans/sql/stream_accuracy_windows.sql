-- RMSE and MAE per production model and UTC event day of on-time newly labelled rows.
WITH prod AS (
  SELECT v.model_name, r.training_ts AS cutoff, c.intercept,
         coalesce(c.weights[list_position(c.features, 'feature1')], 0) AS w1,
         coalesce(c.weights[list_position(c.features, 'feature2')], 0) AS w2,
         coalesce(c.weights[list_position(c.features, 'feature3')], 0) AS w3
  FROM versions v JOIN (SELECT model_name, max(version) AS version FROM versions
                        WHERE stage = 'Production' GROUP BY model_name) m USING (model_name, version)
  JOIN runs r ON r.run_id = v.run_id JOIN coefficients c ON c.run_id = v.run_id
  WHERE r.training_ts IS NOT NULL
), e AS (
  SELECT i.model_name, floor(epoch_us(i.event_ts) / 86400000000)::BIGINT AS day_no,
         i.target - (p.intercept + p.w1 * i.feature1 + p.w2 * i.feature2 + p.w3 * i.feature3) AS err
  FROM incoming i JOIN prod p USING (model_name)
  WHERE i.event_ts > p.cutoff AND epoch_us(i.arrived_ts) - epoch_us(i.event_ts) <= 86400000000
    AND isfinite(i.feature1) AND isfinite(i.feature2) AND isfinite(i.feature3) AND isfinite(i.target)
)
SELECT model_name, make_timestamptz(day_no * 86400000000) AS window_start,
       make_timestamptz((day_no + 1) * 86400000000) AS window_end, count(*)::BIGINT AS n,
       sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae
FROM e GROUP BY model_name, day_no
