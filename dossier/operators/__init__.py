"""Schema-generic DataFrame operators.

Aggregates are offered twice: as lists of ``Column`` expressions, so that
several blocks over the same child table fuse into one ``groupBy().agg()``
(one scan, one shuffle), and as ``DataFrame -> DataFrame`` functions for
standalone use.
"""
