"""Readers and writers: source tables, log files, archives, the fact store, JDBC."""
