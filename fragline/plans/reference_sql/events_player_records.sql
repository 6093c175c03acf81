-- stand-in stat records derived from the shared events table
WITH e AS (
  SELECT *, CASE WHEN regexp_matches(json_extract_string(props, '$.k'), '^-?[0-9]+$')
                 THEN json_extract_string(props, '$.k')::BIGINT END AS k
  FROM events)
SELECT event_id AS seq, 'p' || user_id::VARCHAR AS player,
       CASE user_id % 7 WHEN 0 THEN 'iron' WHEN 1 THEN 'bronze' WHEN 2 THEN 'silver'
            WHEN 3 THEN 'gold' WHEN 4 THEN 'platinum' WHEN 5 THEN 'diamond' END AS tier,
       ((k + event_id) % 13)::DOUBLE AS assists,
       ((event_id * 37) % 5000)::DOUBLE AS damage_received,
       floor((k % 40) * (event_id % 7) / 8)::DOUBLE AS headshots,
       (k % 6)::DOUBLE AS traded, (k % 40)::DOUBLE AS kills, (event_id % 5)::DOUBLE AS matches,
       (event_id % 23)::DOUBLE AS deaths, floor("value" * 100)::DOUBLE AS damage,
       epoch_us(ts) / 1e6 AS "timestamp"
FROM e
