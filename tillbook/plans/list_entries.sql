-- The trimmed, non-blank lines of the hand-kept lists.
SELECT seq, list_name, trim(line, {{white_space}}) AS entry
FROM control_lines
WHERE trim(line, {{white_space}}) <> ''
