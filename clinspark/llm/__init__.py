"""Operators for preparing training text at scale: scoring, cleaning, de-duplication, mixing and encoding.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a folder. Nothing else in the library imports this package.
"""
