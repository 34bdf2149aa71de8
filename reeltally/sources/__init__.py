"""Readers and writers for tables, text files, reports, the warehouse and scratch space."""
