"""The named jobs. Each is a function of (spark, data_dir, **parameters) returning a DataFrame.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``.
"""
