"""Find cohesive subgraphs (k-trusses) in large undirected graphs with PySpark.

>>> edges = trusswork.simplify(trusswork.read_edges(spark, "hdfs:///graphs/contacts"))
>>> trusswork.write_result(trusswork.trusses(edges, k=4), "hdfs:///graphs/trusses")
"""

from trusswork.errors import ProgressMismatch, RoundLimitExceeded
from trusswork.operators.cliques import maximal_cliques
from trusswork.operators.components import connected_components
from trusswork.operators.decomposition import core_numbers, innermost, trussness
from trusswork.operators.edges import degrees, edge_degrees, simplify
from trusswork.operators.forest import spanning_forest
from trusswork.operators.rectangles import bipartite_trusses
from trusswork.operators.triangles import edge_support, triangles, wedges
from trusswork.operators.truss import k_truss, prune_edges, pruning_history, trusses
from trusswork.plans.snapshots import scratch_scope
from trusswork.sources.edge_lists import read_edges
from trusswork.sources.results import read_result, write_result

__all__ = [
    "ProgressMismatch",
    "RoundLimitExceeded",
    "connected_components",
    "core_numbers",
    "degrees",
    "edge_degrees",
    "edge_support",
    "innermost",
    "k_truss",
    "maximal_cliques",
    "prune_edges",
    "pruning_history",
    "read_edges",
    "read_result",
    "scratch_scope",
    "simplify",
    "spanning_forest",
    "triangles",
    "trusses",
    "trussness",
    "wedges",
    "write_result",
]
