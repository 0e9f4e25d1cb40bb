"""Intermediate results that outlive the executors that computed them."""

from tallyflow.session import stored

__all__ = ["stored"]
