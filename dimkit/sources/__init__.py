"""Readers for the warehouse's inputs: source tables, delimited text and JSON documents."""
