SELECT * FROM entity_dim WHERE emtak IS NOT NULL
