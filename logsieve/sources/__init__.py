"""Readers and writers: input tables, output tables, file listings and rule files."""
