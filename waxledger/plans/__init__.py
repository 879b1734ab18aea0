"""Batch jobs, one package per subject area.

A function taking ``(spark, data_dir)`` is a named query over a directory of tables. If its result
can be expressed in plain SQL, a ``.sql`` file of the same name is stored next to it.
"""
