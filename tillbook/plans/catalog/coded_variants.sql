-- Variants that have a barcode, with its trimmed form as code.
SELECT * FROM (SELECT *, trim(barcode, {{white_space}}) AS code FROM catalog_variants)
WHERE code <> ''
