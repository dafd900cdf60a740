"""Readers and writers: tables, topics, text and log files, CSV and JDBC."""
