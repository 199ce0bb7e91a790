"""Readers and writers of the stored tables, folders of JSON entries and queued messages."""
