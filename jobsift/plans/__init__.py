"""Jobs: whole queries over a folder of input tables, each ``(spark, tables_dir) -> DataFrame``."""
