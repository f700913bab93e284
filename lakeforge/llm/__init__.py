"""Operators that turn raw documents and pages into training data.

Each module holds one operator; :mod:`lakeforge.llm.jobs` applies them to a
folder of tables.
"""
