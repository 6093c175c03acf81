-- rows with a K/D above one, strictly; NULL and NaN never count
SELECT count(*) FILTER (WHERE NOT isnan(kd_ratio) AND kd_ratio > 1.0)::BIGINT AS positive_kd_count
FROM profile_store
