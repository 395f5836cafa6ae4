"""Allocate a discount budget across prioritised offers.

Offers are processed in priority order. Rule 1 boosts their discount until both a value target and
a count target are exceeded. Rule 2 then scales the discounts of all remaining offers until the
budget, a fraction of the gross value, is exhausted.
"""
