"""I/O for raw extracts, the ZIP directory, stored tables, the catalog and scratch space."""
