"""Read-only queries: cleaning rules, marts and reports.

Each module defines DataFrame transformations, followed by the named reports that take
``(spark, data_dir)`` and apply them to the tables in that directory.
"""
