-- Message keys delivered on two or more rows.
SELECT msg_id, count(*) AS copies FROM reading_feed GROUP BY msg_id HAVING count(*) >= 2
