"""Reports and searches built on the graph operators."""
