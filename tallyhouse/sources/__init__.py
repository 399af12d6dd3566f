"""Readers and writers for input tables, atomically committed outputs and a relational database."""
