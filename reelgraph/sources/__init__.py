"""Readers and writers: input tables, text files, message topics, databases and saved models."""
