"""Jobs over passenger manifests, each a function of (spark, data_dir) that
reads the Parquet tables in ``data_dir`` and returns a DataFrame."""
