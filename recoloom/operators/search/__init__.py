"""Top-k vector similarity search that avoids materializing query-candidate pairs as rows.

Similar candidates are grouped into a *cell*. A *shard* is the set of candidates held by one task. A query's
threshold (``floor``) is a lower bound on its k-th best score, used to prune cells that cannot reach it.
"""

from recoloom.operators.search.boxes import PartedCosine
from recoloom.operators.search.cells import Cosine, DotProduct
from recoloom.operators.search.nearest import nearest, neighbours
from recoloom.operators.search.spec import Search

__all__ = ["Cosine", "DotProduct", "PartedCosine", "Search", "nearest", "neighbours"]
