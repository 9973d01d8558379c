"""Operators that prepare a text corpus for training language models.

This package depends on the rest of the library, which never imports it. All operators follow the
same column conventions: those that add columns overwrite input columns of the same name and pass
the rest through, and those that return their own schema read only the specified input columns.
"""
