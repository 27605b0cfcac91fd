"""Readers and writers for logs, zipped exports, feature files and incremental tables."""
