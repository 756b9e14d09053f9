-- Landed files with their body as doc, if it is one JSON object.
SELECT *, if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS doc
FROM landed_files
