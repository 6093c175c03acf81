-- the display columns the profile table has
SELECT player, kd_ratio, headshot_percentage, damage_per_kill, impact_score, tier, kills, deaths
FROM profile_store
