"""Column functions: the scalar rules of the cleaned layer and exact decimal rounding."""

from orderlake.functions import expressions

__all__ = ["expressions"]
