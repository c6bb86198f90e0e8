"""Readers and writers: the raw tables, typed points, saved runs and text sinks."""
