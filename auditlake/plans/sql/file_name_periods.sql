SELECT feed, path,
       CASE WHEN feed = 'financial' THEN fin_year WHEN feed = 'tax' AND tax_q IS NOT NULL THEN tax_year END AS year,
       CASE WHEN feed = 'tax' AND tax_year IS NOT NULL THEN tax_q END AS quarter,
       CASE WHEN feed = 'general' THEN true WHEN feed = 'financial' THEN fin_year IS NOT NULL
            WHEN feed = 'tax' THEN tax_year IS NOT NULL AND tax_q IS NOT NULL ELSE false END AS valid
FROM (
    SELECT feed, path,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$'), '^(4[.])?([0-9]{4})[_.]', 2), '') AS INTEGER) AS fin_year,
           TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$'), '^(tasutud_maksud_)?([0-9]{4})_([A-Za-z]+)_kvartal[.]csv$', 2), '') AS INTEGER) AS tax_year,
           CASE lower(regexp_extract(regexp_extract(path, '[^/]*$'), '^(tasutud_maksud_)?([0-9]{4})_([A-Za-z]+)_kvartal[.]csv$', 3))
                WHEN 'i' THEN 1 WHEN 'ii' THEN 2 WHEN 'iii' THEN 3 WHEN 'iv' THEN 4 END AS tax_q
    FROM feed_files WHERE path LIKE '%.csv')
