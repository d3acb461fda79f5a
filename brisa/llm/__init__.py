"""Operators that prepare text for training language models.

Each module holds one operator over a documents, pages or conversations
table. Nothing outside this package imports it.
"""
