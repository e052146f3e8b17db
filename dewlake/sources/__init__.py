"""Storage I/O: input folders, warehouse tables, scratch space and databases."""
