-- mean of the stored headshot percentages that are neither NULL nor NaN
SELECT avg(CASE WHEN isnan(headshot_percentage) THEN NULL ELSE headshot_percentage END) AS avg_headshot
FROM profile_store
