"""Readers for the two rosters: the feed's pages, JSON files, JDBC, snapshots."""
