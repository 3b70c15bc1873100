"""Column expressions shared by the operators."""

from acctlens.functions.columns import (email_key, hash_password, line_amount,
                                        utf16_length)

__all__ = ["email_key", "hash_password", "line_amount", "utf16_length"]
