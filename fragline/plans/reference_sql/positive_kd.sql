-- profile rows with a K/D above one
SELECT player, kd_ratio, kills, deaths, tier, created_at
FROM profile_store WHERE NOT isnan(kd_ratio) AND kd_ratio > 1.0
