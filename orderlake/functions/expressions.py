"""Scalar rules as Spark Column expressions.

They are plain Catalyst expressions (no Python UDF), so they stay inside whole-stage codegen
and fold into the scans that feed them. Money is taken as exact 2-place decimals and every
rounding is half away from zero on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "is_late", "sentiment", "is_high_value", "clean_text", "days_between", "hours_between",
    "elapsed_hours", "total_with_freight", "freight_pct_of_price", "is_installment",
    "payment_label", "category_fallback", "product_volume", "month_start", "money",
    "money_double", "ratio_round", "pct_round", "mean_round", "PAYMENT_LABELS",
    "HIGH_VALUE_THRESHOLD", "clean_key",
]

# Display labels of the payment type codes; any other code, in any other spelling, is "Other".
PAYMENT_LABELS = {
    "credit_card": "Credit Card",
    "boleto": "Boleto",
    "voucher": "Voucher",
    "debit_card": "Debit Card",
}
OTHER_PAYMENT_LABEL = "Other"

# A line is high value when its price is strictly above this amount.
HIGH_VALUE_THRESHOLD = 500

MONEY = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """A double amount as its exact 2-place decimal (the shortest decimal that prints it)."""
    return _c(col).cast(MONEY)


def money_double(col: Column) -> Column:
    """An exact decimal amount rounded to cents, half away from zero, as a double."""
    return F.round(col, 2).cast("double")


def ratio_round(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, half away from zero, exactly.

    ``num`` and ``den`` must be integral (bigint or scale-0 decimal). The quotient is found
    with integer arithmetic, so no binary fraction decides a tie. NULL when ``den`` is 0.
    """
    scale = 10 ** places
    n = F.abs(num).cast("decimal(38,0)")
    d = F.abs(den).cast("decimal(38,0)")
    x = n * F.lit(2 * scale) + d
    y = d * F.lit(2)
    q = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    return F.when(den != 0, (signed / F.lit(scale)).cast("double"))


def _cents(col: Column) -> Column:
    return (col.cast("decimal(38,2)") * 100).cast("decimal(38,0)")


def pct_round(part: Column, whole: Column, places: int = 2) -> Column:
    """100 × part / whole, rounded exactly; both are integral counts or 2-place amounts."""
    return ratio_round(_cents(part) * 100, _cents(whole), places)


def mean_round(total: Column, count: Column, places: int) -> Column:
    """total / count rounded exactly; ``total`` integral or a 2-place amount."""
    return ratio_round(_cents(total), _cents(count), places)


def is_late(estimated: Column | str, actual: Column | str) -> Column:
    """True when the delivery is strictly after the estimate; false when either is NULL."""
    return F.coalesce(_c(actual) > _c(estimated), F.lit(False))


def sentiment(score: Column | str) -> Column:
    """positive for 4 or more, neutral for 3, negative otherwise (NULL included)."""
    s = _c(score)
    return (F.when(s >= 4, F.lit("positive"))
            .when(s == 3, F.lit("neutral"))
            .otherwise(F.lit("negative")))


def is_high_value(amount: Column | str, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """True when the amount is strictly above the threshold; false when NULL."""
    return F.coalesce(_c(amount) > F.lit(threshold), F.lit(False))


def clean_text(col: Column | str) -> Column:
    """Outer U+0020 spaces removed, then upper-cased; tabs, inner spaces and accents stay."""
    return F.upper(F.trim(_c(col)))


def clean_key(col: Column | str) -> Column:
    """Lookup key form of a category name: outer spaces removed, lower-cased."""
    return F.lower(F.trim(_c(col)))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start's date to end's date (day boundaries crossed)."""
    return F.datediff(_c(end), _c(start)).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from start to end: both truncated to the hour, then subtracted."""
    s, e = _c(start), _c(end)
    return (F.datediff(e, s).cast("bigint") * 24 + F.hour(e) - F.hour(s)).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed time from start to end in fractional hours."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def total_with_freight(price: Column | str, freight: Column | str) -> Column:
    """price + freight to cents; NULL if either is NULL."""
    return money_double(money(price) + money(freight))


def freight_pct_of_price(price: Column | str, freight: Column | str) -> Column:
    """100 × freight / price to 2 places when price is positive, else 0."""
    p, f = money(price), money(freight)
    return F.when(p > 0, pct_round(f, p, 2)).otherwise(F.lit(0.0))


def is_installment(installments: Column | str) -> Column:
    """True for more than one installment; false when NULL."""
    return F.coalesce(_c(installments) > 1, F.lit(False))


def payment_label(code: Column | str) -> Column:
    """Exact, case- and space-sensitive mapping of a payment code to its display label."""
    c = _c(code)
    expr = None
    for raw, label in PAYMENT_LABELS.items():
        expr = (F.when(c == raw, F.lit(label)) if expr is None
                else expr.when(c == raw, F.lit(label)))
    return expr.otherwise(F.lit(OTHER_PAYMENT_LABEL))


def category_fallback(english: Column | str, original: Column | str) -> Column:
    """Cleaned English name, else the cleaned original name, else UNKNOWN."""
    return F.coalesce(clean_text(english), clean_text(original), F.lit("UNKNOWN"))


def product_volume(length: Column | str, height: Column | str, width: Column | str) -> Column:
    """length × height × width to 2 places; NULL if any is NULL (exact decimal product)."""
    dims = [_c(c).cast("decimal(20,6)") for c in (length, height, width)]
    return F.round(dims[0] * dims[1] * dims[2], 2).cast("double")


def month_start(ts: Column | str) -> Column:
    """The first day of the timestamp's month at 00:00, without a time zone."""
    return F.trunc(_c(ts), "month").cast("timestamp_ntz")
