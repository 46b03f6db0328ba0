"""Spark MLlib model training and inference on conversation data."""
