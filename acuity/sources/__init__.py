"""I/O utilities: declared schemas, CSV, small artifacts and shared scratch space."""
