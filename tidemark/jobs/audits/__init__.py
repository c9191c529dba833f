"""Audits of source data quality and of drift between the source and the warehouse."""
