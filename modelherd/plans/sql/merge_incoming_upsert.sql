-- Observations after the good incoming rows are upserted by obs_id, the latest arrival winning.
WITH obs AS (
  SELECT DISTINCT obs_id, model_name, segment, feature1, feature2, feature3, target, event_ts FROM observations
), good AS (
  SELECT * FROM incoming WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3)
), win AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY arrived_ts DESC, target DESC NULLS LAST, model_name DESC,
                                  feature1 DESC, feature2 DESC, feature3 DESC, event_ts DESC) = 1
), seg AS (SELECT obs_id, min(segment) AS segment FROM observations GROUP BY obs_id)
SELECT o.*, NULL::TIMESTAMPTZ AS arrived_ts FROM obs o WHERE o.obs_id NOT IN (SELECT obs_id FROM win)
UNION ALL
SELECT w.obs_id, w.model_name, s.segment, w.feature1, w.feature2, w.feature3, w.target, w.event_ts, w.arrived_ts
FROM win w LEFT JOIN seg s USING (obs_id)
