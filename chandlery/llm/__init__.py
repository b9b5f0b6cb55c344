"""Operators that turn crawled text into language-model training data.

Each module holds one operator with its own general interface, and the job that applies it to a
folder of tables. Nothing outside this subpackage depends on it.
"""
