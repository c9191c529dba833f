"""Continuous loads with Structured Streaming.

Streaming state is kept in tables rather than in a state store. It can therefore grow as large
as the warehouse, with no need for a watermark that bounds it by dropping late rows.
"""
