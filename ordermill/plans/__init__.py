"""Pipelines and the runnable jobs composed from the operators."""
