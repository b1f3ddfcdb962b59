"""Analysis of the artist collaboration graph, in which shared tracks link artists."""
