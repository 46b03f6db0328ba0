"""Prebuilt pipelines for a chat service's data directory.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. The directory holds
the tables listed in :mod:`doclake.plans.dataset`. Pipelines that publish write to a new warehouse
in the shared scratch directory and return the data read back from it.
"""
