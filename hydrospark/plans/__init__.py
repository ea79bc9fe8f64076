"""Composed queries and jobs: ``catalog`` reads a folder of tables and returns
lazy results; the job modules read inputs, write their tables and report."""
