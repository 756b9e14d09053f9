SELECT
    seq, file_name, code AS barcode, if(verdict = 'valid', units, NULL) AS quantity, verdict,
    bool_and(verdict IN ('valid', 'empty_line')) OVER (PARTITION BY file_name) AS file_accepted
FROM {{checked_feed}}
