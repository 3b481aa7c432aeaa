"""Truncated singular value decomposition of a sparse matrix stored as a DataFrame."""

from recoloom.operators.svd.decomposition import Decomposition, truncated_svd

__all__ = ["Decomposition", "truncated_svd"]
