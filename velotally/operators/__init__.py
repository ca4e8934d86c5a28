"""DataFrame transformations over counts, sites and network lengths.

Most are lazy. Those that call ``materialize``, ``join_lookup`` or a prefilter from ``screens`` run Spark jobs
eagerly, to persist an intermediate result or to check its size before a broadcast.
"""
