"""Dense subgraph mining. In a tag graph, dense subgraphs correspond to topics."""
