"""Connected components of a graph, for operators on documents."""

from jobsift.operators.components import components

__all__ = ["components"]
