"""Checkpointed services that keep stored tables and landing folders up to date."""
