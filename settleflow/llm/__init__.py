"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface, and a ``run_``
function that applies it to the tables of a folder. ``corpus_pipeline.py`` at
the top of the repository chains five of them.
"""
