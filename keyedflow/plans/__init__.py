"""Named jobs: each takes (spark, tables_dir) and returns the job's result as a DataFrame.

``tables_dir`` is a folder of ``<table>.parquet`` topic dumps in the wire schema.
"""
