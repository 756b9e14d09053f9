WITH trimmed AS (
    SELECT seq, file_name, coalesce(trim(COLUMNS('^(style|clrcde|dim|cost)$'), {{white_space}}), '')
    FROM cost_sheet
), no_lead AS (
    SELECT * REPLACE (if(style LIKE 'W%', style[2:], style) AS style) FROM trimmed
), no_w AS (
    SELECT * REPLACE (if(style LIKE '%W', left(style, -1), style) AS style) FROM no_lead
), no_wc AS (
    SELECT * REPLACE (if(style LIKE '%WC', left(style, -2), style) AS style) FROM no_w
), bare AS (
    SELECT * REPLACE (
        CASE WHEN right(style, 3) IN ('-1F', '-2F') THEN left(style, -3) || '-5'
             WHEN right(style, 2) IN ('-1', '-2') THEN left(style, -2)
             ELSE style END AS style)
    FROM no_wc
)
SELECT
    seq, file_name, style, repeat('0', 3 - length(clrcde)) || clrcde AS color,
    style || '-' || color AS style_color, dim, bare.cost AS written_cost,
    CASE WHEN written_cost = '' THEN 'missing_cost'
         WHEN regexp_full_match(written_cost, '[+-]?[0-9]{1,12}([.][0-9]+)?') THEN 'valid'
         ELSE 'bad_cost' END AS verdict,
    if(verdict = 'valid', TRY_CAST(written_cost AS DECIMAL(18, 4)), NULL) AS cost
FROM bare
