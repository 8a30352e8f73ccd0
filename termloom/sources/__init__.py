"""Readers and writers for tables, vocabulary releases and text exports."""
