-- one scatter point per profile row
SELECT player, headshot_percentage, kd_ratio, tier, kills FROM profile_store
