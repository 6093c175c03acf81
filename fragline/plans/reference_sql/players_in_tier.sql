-- stored profiles of tier Gold, exact match
SELECT player, tier, kills, deaths, kd_ratio, created_at FROM profile_store WHERE tier = 'Gold'
