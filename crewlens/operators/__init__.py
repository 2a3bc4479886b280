"""DataFrame-to-DataFrame operators.

``skew``, ``ranking``, ``percentiles``, ``neighbours`` and ``hierarchy`` are domain-agnostic; the other
modules use them to build the workforce, pay, review and risk tables.
"""
