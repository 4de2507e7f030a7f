"""Column-level building blocks: every function takes and returns a Column.

They are built only from Spark's native expressions, so they stay inside
whole-stage code generation and never cross into Python.
"""
