SELECT status, legal_form, count(*) AS entities FROM entity_dim GROUP BY status, legal_form
