"""Jobs over the shop's tables. Each query takes (spark, tables_dir) and returns a DataFrame."""
