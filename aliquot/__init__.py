"""Spark jobs that turn a sequencing lab's change messages into documents, tables and reports."""

__version__ = "0.1.0"
