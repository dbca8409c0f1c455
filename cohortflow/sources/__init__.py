"""Readers and writers of tables, message folders and exports."""
