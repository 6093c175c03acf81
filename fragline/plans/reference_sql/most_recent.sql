-- ten latest sender timestamps; ties by later updated_at, then player
SELECT row_number() OVER w::INTEGER AS rank, player,
       CASE WHEN isnan("timestamp") THEN NULL ELSE "timestamp" END AS "timestamp", updated_at
FROM profile_store
WINDOW w AS (ORDER BY CASE WHEN isnan("timestamp") THEN NULL ELSE "timestamp" END DESC NULLS LAST,
             updated_at DESC, player NULLS LAST)
QUALIFY rank <= 10
