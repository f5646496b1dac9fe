"""Readers and writers: source tables, landed CSV, the curated lake and the legacy layout."""
