SELECT _id, CAST(sum(c) AS VARCHAR) AS value FROM (SELECT COALESCE(CAST(fiscal_year AS VARCHAR), '') || '_audited_' || COALESCE(audited, '') AS _id, count(*) AS c FROM general_ok GROUP BY fiscal_year, audited) GROUP BY _id
