-- five largest impact scores; ties by earlier created_at, then player
SELECT row_number() OVER w::INTEGER AS rank, player,
       CASE WHEN isnan(impact_score) THEN NULL ELSE impact_score END AS impact_score, kills, assists
FROM profile_store
WINDOW w AS (ORDER BY CASE WHEN isnan(impact_score) THEN NULL ELSE impact_score END DESC NULLS LAST,
             created_at, player NULLS LAST)
QUALIFY rank <= 5
