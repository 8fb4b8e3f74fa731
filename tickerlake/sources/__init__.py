"""Reads: snapshot folders, stored catalog tables, landed feed files, JDBC."""
