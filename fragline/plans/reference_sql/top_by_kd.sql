-- five largest K/D ratios; ties by earlier created_at, then player
SELECT row_number() OVER w::INTEGER AS rank, player,
       CASE WHEN isnan(kd_ratio) THEN NULL ELSE kd_ratio END AS kd_ratio, kills, deaths
FROM profile_store
WINDOW w AS (ORDER BY CASE WHEN isnan(kd_ratio) THEN NULL ELSE kd_ratio END DESC NULLS LAST,
             created_at, player NULLS LAST)
QUALIFY rank <= 5
