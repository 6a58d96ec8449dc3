"""Column expressions. Except for bulk cleaning, all are native Spark SQL (no Python workers)."""
