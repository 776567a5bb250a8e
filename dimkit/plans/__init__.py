"""Warehouse plans: extraction, dimensions, type-2 history, fact loads and reports."""
