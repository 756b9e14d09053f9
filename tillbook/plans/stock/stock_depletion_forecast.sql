SELECT
    barcode, count(*) AS observations, round(regr_slope(quantity, day), 6) AS units_per_day,
    round(greatest(regr_intercept(quantity, day), 0), 6) AS forecast_level
FROM (SELECT *, (epoch(file_time) - (SELECT epoch(max(dropped_at)) FROM stock_feed)) / 86400 - 7
                AS day
      FROM {{file_levels}})
GROUP BY barcode
HAVING count(DISTINCT file_time) >= 3
