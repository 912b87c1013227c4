"""Operators that turn a corpus into training data for language models.

Each module contains one operator or a group of related helpers; ``queries`` applies them to a directory of tables.
"""
