"""Spark jobs that ingest, summarize, report on and reconcile energy meter readings."""

__version__ = "0.1.0"
