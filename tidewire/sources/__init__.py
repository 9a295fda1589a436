"""Readers and writers: landed tables, message topics, JSON/CSV/text files, archives."""
