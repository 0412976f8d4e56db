SELECT r.dataset, r.zone, r.path, r.file_name, r.route_key, r.target_table
FROM routed r JOIN ds d ON d.dataset = r.dataset
WHERE d.key_rule = 'last_token'
