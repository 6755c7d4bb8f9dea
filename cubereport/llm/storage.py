"""Intermediate tables in the folder that all executors share."""

from cubereport.session import stored

__all__ = ["stored"]
