"""One function of (spark, tables_dir) per query, with reference SQL beside each group."""
