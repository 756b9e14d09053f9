SELECT entry AS location FROM {{list_entries}} WHERE list_name = 'locations' ORDER BY seq LIMIT 1
