"""Stationarity, cointegration and Granger causality for panels of paired series ``y`` and ``x``.

All statistics are aggregated over blocks of bounded size, so a series can be of any length.
Series that can't be tested produce nulls instead of failing the job.
"""
