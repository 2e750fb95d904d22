"""Data I/O: schema definitions, exported files and tables persisted between runs."""
