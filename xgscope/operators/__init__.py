"""Cleaning, loading, constraint checks and profiling as DataFrame operators."""
