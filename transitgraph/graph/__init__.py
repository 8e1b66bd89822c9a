"""Graph algorithms implemented as DataFrame joins and aggregations, with no railway-specific logic.

Node IDs are in the ``node`` column. Directed edges (*arcs*) and undirected edges (*links*) have ``src`` and ``dst``
columns; a link is stored once, in either direction. Where a function takes ``keys``, those columns partition the rows
into independent graphs, which are all processed in the same passes.
"""
