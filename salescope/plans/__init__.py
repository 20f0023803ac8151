"""Reports and jobs. Each job takes ``(spark, path)`` to a folder of extracts plus its parameters."""
