"""Operators for preparing language-model training data, each over whole tables.

The rest of the library does not depend on this subpackage.
"""
