"""Readers of stored and staged tables, raw API payloads and external systems."""

from coinlens.sources.tables import read_table

__all__ = ["read_table"]
