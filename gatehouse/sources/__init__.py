"""Readers for the landed tables, each with an explicit schema."""
