"""Accounting rules as DataFrame transformations: turnover, balances and Form 101."""
