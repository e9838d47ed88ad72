"""Readers and writers: landed lines, fields, stop list, saved counts, sinks."""
