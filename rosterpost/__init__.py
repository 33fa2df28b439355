"""Consent-aware mailing lists from membership exports, built on Spark."""

__version__ = "0.1.0"
