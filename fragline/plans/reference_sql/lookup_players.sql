-- stored profiles of the looked-up names, exact match
SELECT player, tier, kills, deaths, kd_ratio, updated_at FROM profile_store
WHERE player IN ('vantablack#0000A', 'Moonquill#00042', 'moonquill#00042', 'nobody#ZZZZZ')
