"""Models for the 40 derived tables.

Each module covers one subject area in three layers: plain DataFrame transformations, models that
bind them to their inputs and output table, and one job per table that computes and writes it.
Every job passes its ``options`` (warehouse, range, networks, run time) to
:func:`slotlake.models.model.refresh`.
"""
