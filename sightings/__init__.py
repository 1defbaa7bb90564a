"""Spark jobs that keep current tables of irrigation groups and their member addresses.

Landed JSON responses and captured HTML pages are flattened into rows, merged into keyed
tables that record first and last sighting, filtered to the groups due for a refresh,
applied per group all-or-nothing, and checked for duplicate or invalid addresses.
Every operator is a DataFrame transformation; fetching is left to other tools.
"""

__version__ = "0.1.0"
