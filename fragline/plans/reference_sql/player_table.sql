-- first twenty rows in table order (created_at, then player)
SELECT row_number() OVER w::INTEGER AS position, player, kd_ratio, headshot_percentage,
       damage_per_kill, impact_score, tier, kills, deaths
FROM profile_store
WINDOW w AS (ORDER BY created_at, player NULLS LAST)
QUALIFY position <= 20
