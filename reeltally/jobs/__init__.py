"""Batch jobs that read files and publish reports or update stored tables."""
