"""Typed requests and three marts built from the raw string-typed request table, with data tests."""
