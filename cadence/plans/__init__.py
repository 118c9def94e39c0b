"""Whole jobs: reports, SQL views and the runnable query catalogue."""
