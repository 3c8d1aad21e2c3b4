SELECT * FROM entity_dim
