"""Readers and writers: feed tables, topics, text streams and JDBC tables."""
