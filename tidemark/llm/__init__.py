"""Operators that turn a raw text corpus into training data.

Each module holds one operator; ``queries`` applies them to landed tables.
"""
