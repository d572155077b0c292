"""Reading input tables, the shared work root, partitioned writes and table registration."""
