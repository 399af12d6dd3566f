"""Operators for the reminder table: lookups, bulk updates, chat command processing and backups."""
