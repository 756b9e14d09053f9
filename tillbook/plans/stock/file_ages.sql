-- The files numbered from the newest.
SELECT file_name, row_number() OVER (ORDER BY max(dropped_at) DESC, file_name DESC) AS age
FROM stock_feed
GROUP BY file_name
