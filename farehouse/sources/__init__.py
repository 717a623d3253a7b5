"""File I/O: schemas, input tables, CSV formats and stored tables."""
