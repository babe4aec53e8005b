"""Tables written once to shared storage between the steps of an operator."""

from cohortmatch.session import stored

__all__ = ["stored"]
