"""Reports and analyses implemented as DataFrame transformations.

Throughout this package, ``sales`` and ``events`` are outputs of :mod:`sharetrail.operators.cleaning`, ``records`` are
raw rows before cleaning, and ``features`` is the output of :func:`sharetrail.operators.features.account_features`.
"""
