SELECT loaded_on, fiscal_year, audited, count(*) AS count
FROM (
    SELECT d.loaded_on, arg_max(a.version, a.modified_at) AS version
    FROM (SELECT DISTINCT CAST(modified_at AS DATE) AS loaded_on FROM arrived WHERE feed = 'general') d
    JOIN arrived a ON a.feed = 'general' AND CAST(a.modified_at AS DATE) <= d.loaded_on
    GROUP BY d.loaded_on, a.path)
JOIN general_ok ON source_file = version
GROUP BY ALL
