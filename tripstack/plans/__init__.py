"""Jobs: each reads raw tables from a data folder (one ``<table>.parquet`` per table) and runs one pipeline step.

Every job with the signature ``(spark, data_dir)`` writes whatever it stores
into a fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and returns its result as a lazy DataFrame.
"""
