"""Query jobs over the shop's tables.  Each public job takes (spark, tables_dir)."""
