"""Whole jobs that write: landing, refreshes, the bar store and their bookkeeping."""
