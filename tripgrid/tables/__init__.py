"""Catalog tables: external file tables, typed views and keyed tables with upserts."""
