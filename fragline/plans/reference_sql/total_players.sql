-- rows of the profile table, repeated players and the NULL player included
SELECT count(*)::BIGINT AS total_players FROM profile_store
