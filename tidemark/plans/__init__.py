"""Composite pipelines built from the operators, and the named jobs."""
