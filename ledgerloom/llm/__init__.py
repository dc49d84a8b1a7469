"""Operations for preparing language-model training data.

Nothing outside this subpackage imports it.  Every module holds one operator
and, at its end, the ready-to-run query over a folder of input tables.
"""
