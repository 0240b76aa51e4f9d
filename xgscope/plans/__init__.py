"""Analytical views, queries, reports and the end-to-end jobs built on them."""
