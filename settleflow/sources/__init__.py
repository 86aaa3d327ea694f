"""Readers for the raw source tables, the paged delivery API and the warehouse table store."""
