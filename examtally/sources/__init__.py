"""Readers and writers for delivered files, raw tables, stored tables and the JSON export."""
