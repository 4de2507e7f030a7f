"""Readers that turn stored raw documents into typed DataFrames."""
