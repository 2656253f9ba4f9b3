"""Storage I/O: input tables, the warehouse, scratch space, archived files and SQL databases."""
