"""Whole-graph algorithms: components, cores, triangles, paths and communities.

Each iteration sends messages from a saved vertex table along the edges and aggregates them. To
handle skew, a hub's outgoing messages are salted and its incoming messages are aggregated before
the shuffle.
"""
