"""Graph sources and sinks: the graph store, files, JSON documents and batch messages."""
