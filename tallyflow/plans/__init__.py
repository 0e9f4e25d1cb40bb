"""Jobs over the named tables of a data folder.

Each job is a function ``job(spark, data_dir, **params) -> DataFrame`` that
reads the tables it needs from ``data_dir`` and returns its result lazily
(streaming jobs run their stream to completion first and return the table
it wrote).
"""
