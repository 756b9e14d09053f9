WITH marked AS (
    SELECT *, quantity IS DISTINCT FROM lag(quantity) OVER (
        PARTITION BY barcode ORDER BY file_time, file_name) AS starts_run
    FROM {{file_levels}}
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (
        PARTITION BY barcode ORDER BY file_time, file_name) AS period_no
    FROM marked
)
SELECT
    barcode, period_no, quantity, min(file_time) AS valid_from,
    lead(min(file_time)) OVER (PARTITION BY barcode ORDER BY period_no) AS valid_to,
    count(*) AS file_count
FROM numbered
GROUP BY barcode, period_no, quantity
