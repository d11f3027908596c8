"""Table storage: the Parquet warehouse and the cluster's shared scratch folder."""
