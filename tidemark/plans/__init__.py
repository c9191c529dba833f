"""Sync plans: table specifications (`TableSpec`) and the steps that sync them (`Sync`)."""
