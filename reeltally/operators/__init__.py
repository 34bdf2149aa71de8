"""Reusable DataFrame operations shared by the plans, jobs and models."""
