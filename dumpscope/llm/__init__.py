"""Preparing text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to whole tables.
Operators take DataFrames or columns, read every text in full and keep every
row: limits are parameters, never caps on what is looked at.
"""
