"""Readers and writers: stored tables, XML feed documents and folders, JDBC."""
