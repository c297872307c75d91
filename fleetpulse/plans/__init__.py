"""Named fleet jobs: each takes ``(spark, base)`` (the folder of the table files) and returns a DataFrame."""
