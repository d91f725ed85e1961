"""Runnable jobs: read the tables under a root folder, run the operators, store results."""
