"""Membership business rules, implemented as DataFrame transformations.

Inputs are expected in the form provided by :class:`rosterpost.sources.exports.Exports`: typed, and with
missing-value tokens converted to null.
"""
