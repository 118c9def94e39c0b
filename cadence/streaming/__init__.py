"""Structured Streaming jobs: plays, catalog changes and CSV lines processed as they arrive.

Every job keeps its progress in a checkpoint folder and writes its results so
that a batch redone after a stop replaces what it wrote before, so a restart
neither loses nor repeats input.
"""
