"""Runnable jobs: read the source tables from a folder, run the operators, write results."""
