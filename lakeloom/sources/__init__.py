"""Readers and writers: JSON exports, catalog tables, views, JDBC snapshots."""
