"""Column-level cleansing functions.

Every function takes and returns a ``Column`` built only from Spark's
built-in expressions, so the whole cleansing layer stays inside
whole-stage code generation and never leaves the JVM.

"Blank" always means the space character U+0020: Spark's ``trim`` removes
exactly that and keeps tabs, carriage returns and no-break spaces.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth dates before this day are treated as implausible.
EARLIEST_BIRTHDATE = _dt.date(1924, 1, 1)
# Default upper bound for birth dates and reference day for ages.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)

# Code tables: raw code (after trimming and upper-casing) -> label.
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
CUSTOMER_GENDER_LABELS = {"M": "Male", "F": "Female"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
ERP_GENDER_LABELS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
COUNTRY_LABELS = {"DE": "Germany", "US": "United States", "USA": "United States"}
MAINTENANCE_LABELS = {"YES": "Yes", "NO": "No"}
MISSING = "N/A"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Remove leading and trailing U+0020 blanks; null stays null."""
    return F.trim(_col(c))


def strip_line_breaks(c) -> Column:
    """Remove every CR and LF, wherever they stand, then surrounding blanks."""
    return F.trim(F.translate(_col(c), "\r\n", ""))


def is_untrimmed(c) -> Column:
    """True when the value carries a leading or trailing blank; null for null."""
    c = _col(c)
    return c != F.trim(c)


def map_codes(normalised: Column, labels: dict[str, str], default) -> Column:
    """Look a normalised code up in ``labels``; ``default`` when absent.

    ``default`` is a Column (for pass-through styles) or a literal.
    """
    out = None
    for code, label in labels.items():
        cond = normalised == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    default = default if isinstance(default, Column) else F.lit(default)
    return out.otherwise(default)


def marital_status_label(c) -> Column:
    """'S' -> Single, 'M' -> Married after trimming and upper-casing; else N/A."""
    return map_codes(F.upper(trim_blanks(c)), MARITAL_STATUS_LABELS, MISSING)


def customer_gender_label(c) -> Column:
    """'M' -> Male, 'F' -> Female after trimming and upper-casing; else N/A."""
    return map_codes(F.upper(trim_blanks(c)), CUSTOMER_GENDER_LABELS, MISSING)


def product_line_label(c) -> Column:
    """Product line code to its name after trimming and upper-casing; else N/A."""
    return map_codes(F.upper(trim_blanks(c)), PRODUCT_LINE_LABELS, MISSING)


def erp_gender_label(c) -> Column:
    """ERP gender text: trim blanks, then drop CR, then upper-case, then map.

    The order matters: ``'F \\r'`` keeps its blank (it is not at the end until
    the CR is gone) and maps to N/A, while ``' female\\r'`` maps to Female.
    """
    norm = F.upper(F.replace(trim_blanks(c), F.lit("\r"), F.lit("")))
    return map_codes(norm, ERP_GENDER_LABELS, MISSING)


def country_label(c) -> Column:
    """Country code or name with line-break debris removed.

    'DE' -> Germany, 'US'/'USA' -> United States (case-sensitive), empty or
    null -> N/A, anything else is returned cleaned but otherwise as is.
    """
    cleaned = strip_line_breaks(c)
    return (
        F.when(cleaned.isNull() | (cleaned == ""), F.lit(MISSING))
        .otherwise(map_codes(cleaned, COUNTRY_LABELS, cleaned))
    )


def maintenance_label(c) -> Column:
    """'YES'/'NO' in any case and with debris -> Yes/No; other values raw."""
    raw = _col(c)
    norm = F.upper(strip_line_breaks(raw))
    return map_codes(norm, MAINTENANCE_LABELS, raw)


def parse_int_date(c) -> Column:
    """Integer ``yyyymmdd`` to a date.

    Null when the value is null, zero, not eight characters as decimal text
    (a minus sign counts, so only 10000000..99999999 qualify), or not a real
    calendar date (month 13, 30 February, day 00). Never raises.

    Year, month and day are taken apart arithmetically and the day is
    checked against the month's last day, which keeps the whole rule in
    integer expressions instead of parsing text per row.
    """
    v = _col(c)
    year = (v / 10000).cast("int")
    month = (v / 100).cast("int") % 100
    day = v % 100
    plausible = v.between(10000000, 99999999) & month.between(1, 12) & (day >= 1)
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day <= month_end, F.make_date(year, month, day)))


def int_date_is_malformed(c) -> Column:
    """Format check on a raw integer date: non-positive, not eight
    characters, above 20500101 or below 19000101. Null for null input."""
    c = _col(c)
    return (
        (c <= 0)
        | (F.length(c.cast("string")) != 8)
        | (c > 20500101)
        | (c < 19000101)
    )


def repair_sales(sales, quantity, price) -> Column:
    """Line amount: |price| * quantity when the raw amount is missing,
    non-positive or inconsistent; otherwise the raw amount.

    A comparison with null is not true, so a positive amount is kept when
    price or quantity is null.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(F.coalesce(bad, F.lit(False)), expected).otherwise(s)


def repair_price(sales, quantity, price) -> Column:
    """Unit price: raw sales divided by quantity (truncated toward zero) when
    the raw price is missing or non-positive; otherwise the raw price.

    Reads the *raw* sales amount, never the repaired one.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    return F.when(p.isNull() | (p <= 0), truncating_divide(s, q)).otherwise(p)


def truncating_divide(a, b) -> Column:
    """Integer quotient truncated toward zero; null when b is 0 or null.

    Both operands are 32-bit integers, so the double quotient always lies on
    the correct side of the next integer and the cast truncates exactly.
    """
    return (_col(a) / F.nullif(_col(b), F.lit(0))).cast("int")


def category_id(product_key) -> Column:
    """First five characters of the product key with '-' turned into '_'."""
    return F.replace(F.substring(_col(product_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(product_key) -> Column:
    """Product key from its 7th character; empty when shorter; null for null."""
    return F.substring(_col(product_key), 7, 2147483647)


def strip_prefix(c, prefix: str) -> Column:
    """Drop ``prefix`` (case-sensitive) from the start when present."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2147483647)).otherwise(c)


def remove_char(c, ch: str) -> Column:
    """Remove every occurrence of ``ch``."""
    return F.replace(_col(c), F.lit(ch), F.lit(""))


def null_outside(c, low, high) -> Column:
    """Null out values outside ``[low, high]``; both bounds are kept."""
    c = _col(c)
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    return F.when((c < lo) | (c > hi), F.lit(None)).otherwise(c)


def prefer(primary, fallback, missing: str = MISSING) -> Column:
    """The primary value unless it equals the missing marker (or is null),
    else the fallback, else the missing marker."""
    p = _col(primary)
    return F.when(p != F.lit(missing), p).otherwise(F.coalesce(_col(fallback), F.lit(missing)))
