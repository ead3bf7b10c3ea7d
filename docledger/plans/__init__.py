"""Query jobs: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding the ERP tables as ``<table>.parquet``.
"""
