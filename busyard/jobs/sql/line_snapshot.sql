-- Every line version.
SELECT object_id AS line_id, short_name, valid_from, valid_until FROM network_names WHERE kind = 'line'
