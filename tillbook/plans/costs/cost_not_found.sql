SELECT
    seq AS sheet_seq, '' AS custno, '' AS custnm,
    regexp_extract(style_color, '(?s)^(.*)-', 1) AS style,
    split_part(style_color, '-', -1) AS clrcde,
    '' AS size, dim, written_cost AS cost, '' AS gsell, '' AS nsell
FROM {{cost_rows}}
WHERE verdict = 'valid' AND seq NOT IN (SELECT seq FROM {{cost_matches}})
