"""Readers and writers for input tables, export files, directory trees, published layers and scratch storage."""
