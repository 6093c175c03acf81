-- ten most kills; ties by earlier created_at, then player
SELECT row_number() OVER w::INTEGER AS rank, player,
       CASE WHEN isnan(kills) THEN NULL ELSE kills END AS kills, deaths, tier
FROM profile_store
WINDOW w AS (ORDER BY CASE WHEN isnan(kills) THEN NULL ELSE kills END DESC NULLS LAST,
             created_at, player NULLS LAST)
QUALIFY rank <= 10
