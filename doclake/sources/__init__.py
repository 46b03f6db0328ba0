"""Document sources: JSON Lines exports, Spark connectors and Parquet directories."""
