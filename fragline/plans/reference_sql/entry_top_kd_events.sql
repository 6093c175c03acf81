-- five best players by current K/D among the events stand-in records
WITH e AS (
  SELECT *, CASE WHEN regexp_matches(json_extract_string(props, '$.k'), '^-?[0-9]+$')
                 THEN json_extract_string(props, '$.k')::BIGINT END AS k
  FROM events),
r AS (
  SELECT event_id AS seq, 'p' || user_id::VARCHAR AS player,
         (k % 40)::DOUBLE AS kills, (event_id % 23)::DOUBLE AS deaths
  FROM e),
m AS (
  SELECT *, CASE WHEN kills IS NOT NULL AND kills <> 0 AND deaths IS NOT NULL AND deaths <> 0
                 THEN printf('%.2f', kills / greatest(deaths, 1))::DOUBLE END AS kd_ratio
  FROM r),
p AS (
  SELECT player,
         arg_max(kills, seq) FILTER (WHERE kills IS NOT NULL) AS kills,
         arg_max(deaths, seq) FILTER (WHERE deaths IS NOT NULL) AS deaths,
         arg_max(kd_ratio, seq) FILTER (WHERE kd_ratio IS NOT NULL) AS kd_ratio,
         min(seq) AS first_seq
  FROM m GROUP BY player)
SELECT row_number() OVER (ORDER BY kd_ratio DESC NULLS LAST, first_seq)::INTEGER AS rank,
       player, kd_ratio, kills, deaths
FROM p
QUALIFY rank <= 5
