"""A payments warehouse on PySpark: file and stream loaders, a clean layer, marts and reports."""
