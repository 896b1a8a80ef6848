"""Pipelines: each composes filters, cleansing, reports and merges into one job."""
