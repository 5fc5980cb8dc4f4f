"""The programme's datasets and reports, one package per subject area.

A job takes ``(spark, source)``, where ``source`` is a snapshot folder, and returns a DataFrame.
Jobs that write tables also take an ``output`` folder. Report dates are keyword arguments.
Functions that take a ``Snapshot`` or DataFrames are composable transformations and write nothing.
"""
