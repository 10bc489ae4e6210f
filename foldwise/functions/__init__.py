"""Column expressions shared by the operators."""

from foldwise.functions.exprs import (
    fold_hash,
    hash_prefix_int,
    quote_ident,
    ratio,
    student_t_p_value,
    t5_text,
    wide_array_expr,
)

__all__ = [
    "fold_hash",
    "hash_prefix_int",
    "quote_ident",
    "ratio",
    "student_t_p_value",
    "t5_text",
    "wide_array_expr",
]
