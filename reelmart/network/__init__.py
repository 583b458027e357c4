"""Graph algorithms on the cast network, in which actors are connected by shared films.

The network is stored as bipartite film-actor edges and never expanded into actor pairs, so it grows linearly with cast
size. Every iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""
