"""Predefined reports and jobs. Each is a function of (spark, data_dir), where `data_dir` holds the input tables.

Queries that write output use a new scratch workspace on shared storage, which lasts until the application exits.
To keep the output, call the jobs in `aftertaste.jobs` with your own workspace.
"""
