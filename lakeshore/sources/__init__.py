"""Readers: files, JDBC, message topics and paged HTTP APIs."""
