"""General DataFrame operators used by the models and analyses."""
