"""Composed plans: the traffic report and the store pipelines (dimension, loading, daily runs, publishing)."""
