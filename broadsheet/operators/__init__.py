"""Reusable DataFrame transformations for jobs and analyses."""
