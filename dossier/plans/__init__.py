"""The credit-default jobs, built from the generic operators.

This is the only layer that knows concrete table and column names.
"""
