"""Analytic Hierarchy Process (AHP): derive criterion weights from pairwise judgments and rank alternatives.

A *profile* is one decision maker. A *set* is one profile's judgments among the children of one
parent criterion. An *alternative* is a row with one rating per leaf criterion, where higher is better.
"""
