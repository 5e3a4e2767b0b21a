"""Jobs: each reads the raw tables from a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` where
``data_dir`` holds one ``<table>.parquet`` per raw table.
"""
