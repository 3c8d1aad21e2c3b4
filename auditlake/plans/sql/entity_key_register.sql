SELECT reg_code, row_number() OVER (ORDER BY first_load.modified_at, first_load.path, reg_code) AS entity_key,
       first_load.path AS first_file, first_load.modified_at AS first_loaded, current
FROM (
    SELECT reg_code, min({'modified_at': modified_at, 'path': path}) AS first_load,
           bool_or(version IN (SELECT arg_max(version, modified_at) FROM arrived GROUP BY path)) AS current
    FROM (SELECT reg_code, source_file FROM general_ok UNION SELECT reg_code, source_file FROM tax_ok)
    JOIN arrived ON source_file = version
    WHERE reg_code IS NOT NULL GROUP BY reg_code)
