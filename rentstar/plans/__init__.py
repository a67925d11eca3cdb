"""Rental plans: staging, the star schema, marts, reports and data checks."""
