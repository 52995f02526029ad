"""Eagerly executed jobs that copy objects and write tables and error files.

Each job takes a ``workspace`` directory for its results, quarantined records and progress state.
"""
