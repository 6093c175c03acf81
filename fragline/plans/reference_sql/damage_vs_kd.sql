-- one scatter point per profile row
SELECT player, damage_per_kill, kd_ratio, tier, kills FROM profile_store
