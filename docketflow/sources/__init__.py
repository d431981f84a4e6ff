"""Readers and writers: captured page tables, the case store and run requests."""
