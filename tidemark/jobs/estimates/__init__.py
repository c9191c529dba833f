"""Estimates computed from fixed-size sketches or from models trained on order data."""
