-- players stored in more than one row
SELECT player, count(*)::BIGINT AS n FROM profile_store
WHERE player IS NOT NULL GROUP BY player HAVING count(*) > 1
