"""The jobs.  Each module holds the DataFrame transforms for one input family and thin
``(spark, tables_dir)`` functions that read the named tables of a folder and run them."""
