"""Operators shared by all bots: webhook decoding, message filtering, commands and traffic metrics."""
