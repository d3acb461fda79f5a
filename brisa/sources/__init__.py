"""Readers: the input tables of a lake snapshot and the raw JSON lake."""

from brisa.sources.tables import InputTables

__all__ = ["InputTables"]
