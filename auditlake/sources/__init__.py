"""Feed specifications, raw readers, file listings and raw archives."""
