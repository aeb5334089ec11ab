"""Transformations shared by batch jobs, streaming jobs and reports."""
