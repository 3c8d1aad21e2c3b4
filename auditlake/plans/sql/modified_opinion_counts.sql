SELECT fiscal_year, count(*) AS opinions,
       count(*) FILTER (WHERE regexp_matches(COALESCE(modification_main, ''), '[^ ]') OR regexp_matches(COALESCE(modification_other, ''), '[^ ]')
                        OR regexp_matches(COALESCE(modification_cont, ''), '[^ ]')) AS modified,
       count(*) FILTER (WHERE regexp_matches(COALESCE(modification_cont, ''), '[^ ]')) AS going_concern,
       avg(length(modification_main)) AS avg_main_chars
FROM general_ok WHERE audit_decision IS NOT NULL GROUP BY fiscal_year
