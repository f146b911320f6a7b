from tests import brute_force
from tests.graphs import clique, make_df, path, random_graph, rows, star
from trusswork.jobs.stored_components import StoredComponents
from trusswork.operators.forest import hub_spanning_forest
from trusswork.plans.snapshots import snapshot


def test_vertices_attach_to_highest_degree_neighbour(spark, either_size):
    # Vertex -1 has a higher degree than its neighbours, but they all attach to -2.
    competing_hubs = star(-1, range(-13, -10)) | star(-2, range(-15, -10))
    graph = random_graph(4, communities=3) | competing_hubs | path(range(-30, -24))
    adjacency = brute_force.neighbours(graph)
    edges_by_cost = sorted(
        graph,
        key=lambda pair: (sorted(-len(adjacency[vertex]) for vertex in pair), pair),
    )
    forest_df, labels_df = hub_spanning_forest(snapshot(make_df(spark, graph)))
    assert sorted(map(tuple, forest_df.collect())) == sorted(
        brute_force.spanning_forest(edges_by_cost)
    )
    assert rows(labels_df) == set(brute_force.components(graph).items())


def test_rebuild_does_not_materialize_per_edge_costs(spark, tmp_path, written_rows):
    graph = clique(*range(30)) | clique(*range(30, 60)) | {(29, 30)}
    edges_df = snapshot(make_df(spark, graph))
    component_store = StoredComponents(spark, str(tmp_path))
    written_rows.clear()
    component_store.rebuild(0, edges_df)
    assert max(written_rows) <= 60
    assert rows(component_store.read(0)) == {(vertex, 0) for vertex in range(60)}
