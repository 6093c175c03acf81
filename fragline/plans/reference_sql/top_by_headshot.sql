-- five largest headshot percentages; ties by earlier created_at, then player
SELECT row_number() OVER w::INTEGER AS rank, player,
       CASE WHEN isnan(headshot_percentage) THEN NULL ELSE headshot_percentage END AS headshot_percentage,
       kills, headshots
FROM profile_store
WINDOW w AS (ORDER BY CASE WHEN isnan(headshot_percentage) THEN NULL ELSE headshot_percentage END
             DESC NULLS LAST, created_at, player NULLS LAST)
QUALIFY rank <= 5
