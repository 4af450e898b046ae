"""Named jobs. Each takes ``(spark, root)`` where ``root`` is the folder holding
the raw input tables, reads what it needs and returns a lazy DataFrame."""
