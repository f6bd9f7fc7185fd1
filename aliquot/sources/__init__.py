"""Readers and writers for input tables, landing folders and the tables maintained by the jobs."""
