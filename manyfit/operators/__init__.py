"""Reusable DataFrame transformations. Each one processes all datasets in the same Spark job."""
