-- mean of the stored K/D ratios that are neither NULL nor NaN
SELECT avg(CASE WHEN isnan(kd_ratio) THEN NULL ELSE kd_ratio END) AS avg_kd FROM profile_store
