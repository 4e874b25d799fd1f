"""Readers and writers for delimited files, input tables, output tables and model directories."""
