SELECT seq FROM {{cost_rows}}
WHERE file_name || ',' || style_color || ',' || dim
    IN (SELECT entry FROM {{list_entries}} WHERE list_name = 'cost_progress')
