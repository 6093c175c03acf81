-- largest stored K/D, NaN treated as missing
SELECT max(CASE WHEN isnan(kd_ratio) THEN NULL ELSE kd_ratio END) AS top_kd FROM profile_store
