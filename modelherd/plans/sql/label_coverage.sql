-- Per model and UTC event day: rows, labelled rows, rows usable for accuracy and the labelled share.
SELECT model_name, make_date(1970, 1, 1) + CAST(floor(epoch_us(event_ts) / 86400000000) AS INTEGER) AS day,
       count(*)::BIGINT AS rows, count(target)::BIGINT AS labelled,
       count(*) FILTER (WHERE isfinite(feature1) AND isfinite(feature2) AND isfinite(feature3) AND isfinite(target))::BIGINT AS usable,
       count(target) / count(*) AS labelled_share
FROM incoming GROUP BY ALL
