"""Ledger reports, implemented as DataFrame transformations."""
