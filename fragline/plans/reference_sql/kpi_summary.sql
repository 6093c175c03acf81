-- the five headline KPIs in one row
SELECT count(*)::BIGINT AS total_players,
       avg(CASE WHEN isnan(kd_ratio) THEN NULL ELSE kd_ratio END) AS avg_kd,
       avg(CASE WHEN isnan(headshot_percentage) THEN NULL ELSE headshot_percentage END) AS avg_headshot,
       max(CASE WHEN isnan(kd_ratio) THEN NULL ELSE kd_ratio END) AS top_kd,
       count(*) FILTER (WHERE NOT isnan(kd_ratio) AND kd_ratio > 1.0)::BIGINT AS positive_kd_count
FROM profile_store
