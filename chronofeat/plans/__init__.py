"""Composed plans: training-set retrieval, snapshots and materialization, data-quality reports."""
