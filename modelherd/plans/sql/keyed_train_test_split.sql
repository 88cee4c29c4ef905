-- Keyed uniform number and split of every distinct observation id.
SELECT obs_id, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT obs_id, ('0x' || substr(md5('42:' || obs_id), 1, 8))::BIGINT / 4294967296 AS u
      FROM observations)
