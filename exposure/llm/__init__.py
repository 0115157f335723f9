"""Corpus preparation for language-model training: language identification,
duplicate removal at byte, line and document level, decontamination, secret and
URL filters, n-gram scoring, nearest neighbours and sequence packing.

Each module holds one operator on DataFrames; :mod:`exposure.llm.queries` applies
them to a folder of corpus tables.
"""
