"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface; ``jobs``
applies them to the stored tables with the settings used in production.
"""
