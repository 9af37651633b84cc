"""DataFrame-to-DataFrame operators: counting, links, graph, PageRank, traversal, snapshots, sketches."""
