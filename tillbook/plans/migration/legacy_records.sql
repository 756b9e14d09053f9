-- Every data line's fields. Splitting at quotes leaves the quoted text in every second piece.
WITH pieces AS (
    SELECT seq, file_kind, string_split(line, '"') AS pieces,
           MAP {'orders': 11, 'addresses': 8, 'order_items': 4, 'payments': 3}[file_kind] AS width
    FROM legacy_lines
    WHERE line <> '' AND NOT starts_with(line, 'entity_id,') AND width IS NOT NULL
), marked AS (
    SELECT *, array_to_string(list_transform(pieces, lambda piece, i:
        CASE WHEN i % 2 = 0 THEN piece
             WHEN piece = '' AND i > 1 AND i < len(pieces) THEN '"'
             ELSE replace(piece, ',', chr(31)) END), '') AS unquoted
    FROM pieces
)
SELECT seq, file_kind, width, [nullif(cell, '') FOR cell IN string_split(unquoted, chr(31))] AS f
FROM marked
