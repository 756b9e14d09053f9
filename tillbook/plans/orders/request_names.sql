-- The trimmed, non-empty pieces of every order request.
SELECT seq AS request_seq, pos, trim(piece, {{white_space}}) AS name
FROM (SELECT seq, unnest(string_split(line, ',')) AS piece,
             generate_subscripts(string_split(line, ','), 1) AS pos
      FROM control_lines WHERE list_name = 'order_requests')
WHERE trim(piece, {{white_space}}) <> ''
