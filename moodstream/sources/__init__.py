"""Readers for archived topic records, landed feed lines and rule tables."""
