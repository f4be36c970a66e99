-- Total check-ins per business; empty map 0, null map null.
SELECT business_id,
       CASE WHEN time IS NULL THEN NULL ELSE coalesce(list_sum(map_values(time)), 0) END::BIGINT AS checkin
FROM checkins
