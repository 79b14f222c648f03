"""Operators that prepare text for training language models.

Each module holds one operator that works on any DataFrame with the columns
it names; :mod:`telemetra.llm.queries` applies them to whole tables.
"""
