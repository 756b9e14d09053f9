-- Compares all pairs. Two texts are one edit apart if they agree before and after one place.
WITH typed AS (
    SELECT barcode, count(*) AS feed_rows
    FROM {{valid_feed}} WHERE NOT is_known AND barcode <> '' GROUP BY barcode
), known AS (
    SELECT code AS candidate, arg_min(variant_id, seq) AS variant_id
    FROM {{coded_variants}} GROUP BY code
)
SELECT barcode, candidate, if(barcode = candidate, 0, 1) AS distance, feed_rows, variant_id
FROM typed, known
WHERE levenshtein(barcode, candidate) <= 4 AND list_bool_or([
    left(barcode, i) = left(candidate, i) AND (
        substr(barcode, i + 2) IN (substr(candidate, i + 1), substr(candidate, i + 2))
        OR substr(barcode, i + 1) = substr(candidate, i + 2))
    FOR i IN range(length(barcode) + 1)
])
