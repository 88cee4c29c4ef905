-- Per model and UTC landing day: incoming rows by arrival delay bucket, and the largest delay in hours.
WITH d AS (
  SELECT model_name, make_date(1970, 1, 1) + CAST(floor(epoch_us(arrived_ts) / 86400000000) AS INTEGER) AS landing_day,
         epoch_us(arrived_ts) - epoch_us(event_ts) AS delay
  FROM incoming
)
SELECT model_name, landing_day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE delay <= 3600000000)::BIGINT AS within_hour,
       count(*) FILTER (WHERE delay > 3600000000 AND delay <= 86400000000)::BIGINT AS within_day,
       count(*) FILTER (WHERE delay > 86400000000 AND delay <= 7 * 86400000000)::BIGINT AS within_week,
       count(*) FILTER (WHERE delay > 7 * 86400000000)::BIGINT AS later,
       max(delay / 3600000000.0) AS max_delay_hours
FROM d GROUP BY model_name, landing_day
