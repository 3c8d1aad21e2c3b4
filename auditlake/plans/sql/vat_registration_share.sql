SELECT upper(trim(emtak_field, ' ')) AS emtak, year, quarter, count(DISTINCT reg_code) AS entities,
       count(DISTINCT reg_code) FILTER (WHERE lower(trim(sales_tax_reg, ' ')) = 'jah') AS vat_entities,
       (count(DISTINCT reg_code) FILTER (WHERE lower(trim(sales_tax_reg, ' ')) = 'jah')) / count(DISTINCT reg_code) AS share
FROM tax_ok WHERE reg_code IS NOT NULL GROUP BY 1, 2, 3
