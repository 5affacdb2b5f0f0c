-- Message ids delivered more than once.
SELECT msg_id, count(*) AS deliveries, min(published_at) AS first_published_at FROM game_messages GROUP BY msg_id HAVING count(*) > 1
