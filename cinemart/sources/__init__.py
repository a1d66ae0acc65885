"""Readers and writers at the edges of the jobs: raw tables, dump files,
stored tables, relational stores, search documents and messages."""
