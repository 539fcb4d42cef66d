"""Column -> Column building blocks.

Every helper returns a built-in Spark expression, so the work stays inside the
JVM (whole-stage code generation where Spark supports it) and no Python runs
per row.  Survey-specific codes and labels are passed in by the caller; the
crop survey's values live in :mod:`surco.plans.survey`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

# Wide decimal used between reading a source value and conforming it to its
# stored type: exact for every double's shortest form and for GPS text with up
# to 12 decimals, and wide enough for sentinels such as -999999999.
WIDE_DECIMAL = DecimalType(38, 12)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_array(c: ColumnOrName) -> Column:
    """Parse survey array text such as ``{3,1,NULL}`` into ``array<int>``.

    ``{}`` gives an empty array, a null cell stays null, ``NULL`` elements
    become null elements, and order and repeats are kept.  A non-numeric
    element fails the cast (strict, as the stored lists are integer codes).
    """
    c = _col(c)
    inner = F.regexp_replace(F.trim(c), r"^\{|\}$", "")
    items = F.split(inner, ",")
    parsed = F.transform(
        items,
        lambda x: F.when(F.upper(F.trim(x)) == "NULL", F.lit(None).cast("int")).otherwise(
            F.trim(x).cast("int")
        ),
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("array<int>"))
        .when(F.trim(inner) == "", F.array().cast("array<int>"))
        .otherwise(parsed)
    )


def completed(result: ColumnOrName = "resultado", second: ColumnOrName = "resultadost", code: int = 1) -> Column:
    """True when either outcome version equals ``code``; nulls match neither."""
    return F.coalesce(_col(result) == code, F.lit(False)) | F.coalesce(_col(second) == code, F.lit(False))


def recode_yes_no(c: ColumnOrName, yes: int = 1, no: int = 2) -> Column:
    """``yes`` -> true, ``no`` -> false, anything else (9, null, ...) -> null."""
    c = _col(c)
    return F.when(c == yes, F.lit(True)).when(c == no, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def reconcile_answers(a: ColumnOrName, b: ColumnOrName, fallback=0) -> Column:
    """Merge two versions of one answer.

    The non-null one wins when the other is null, equal versions give that
    value, and a conflict or two nulls give ``fallback``.  This is not
    ``coalesce``: a disagreement must not silently prefer the first version.
    """
    a, b = _col(a), _col(b)
    return (
        F.when(a.isNull() & b.isNotNull(), b)
        .when(b.isNull() & a.isNotNull(), a)
        .when(a == b, a)
        .otherwise(F.lit(fallback))
    )


def literal_map(mapping: Mapping) -> Column:
    """A literal ``map`` column built from a small Python mapping."""
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def decode_labels(c: ColumnOrName, labels: Mapping, default: str) -> Column:
    """Code to label through a literal map; unknown codes and nulls take ``default``."""
    return F.coalesce(F.try_element_at(literal_map(labels), _col(c)), F.lit(default))


def classify_labels(c: ColumnOrName, groups: Mapping[str, Sequence[str]], default: str) -> Column:
    """Exact-text classification: the group whose label list holds the value, else ``default``."""
    c = _col(c)
    expr = None
    for group, labels in groups.items():
        cond = c.isin(list(labels))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def override_by_range(target: ColumnOrName, driver: ColumnOrName, ranges: Iterable[tuple[int, int, int]]) -> Column:
    """Replace ``target`` by ``value`` when ``driver`` lies in ``[lo, hi]``; otherwise keep it."""
    driver = _col(driver)
    expr = None
    for lo, hi, value in ranges:
        cond = driver.between(lo, hi)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return _col(target) if expr is None else expr.otherwise(_col(target))


def remap_codes(c: ColumnOrName, canonical: Mapping[int, Sequence[int]]) -> Column:
    """Collapse raw codes to canonical ones (``{canonical: raw codes}``); others pass through."""
    flat = {raw: code for code, raws in canonical.items() for raw in raws}
    c = _col(c)
    return F.coalesce(F.try_element_at(literal_map(flat), c), c)


def choose_columns(flag: ColumnOrName, primary: ColumnOrName, alternate: ColumnOrName, code: int = 1) -> Column:
    """``primary`` when ``flag`` is ``code`` or null, else ``alternate`` (no fallback between sides)."""
    return F.when(F.coalesce(_col(flag), F.lit(code)) == code, _col(primary)).otherwise(_col(alternate))


def format_list(c: ColumnOrName, sep: str = ", ") -> Column:
    """Render an array as ``[a, b]``; null elements are skipped, ``[]`` stays, null stays null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(c, lambda x: x.cast("string")), sep), F.lit("]"))
    )


def repair_values(c: ColumnOrName, repairs: Mapping[str, str]) -> Column:
    """Replace whole values listed in ``repairs`` (exact match); every other text is unchanged."""
    c = _col(c)
    if not repairs:
        return c
    return F.coalesce(F.try_element_at(literal_map(repairs), c), c)


def replace_all(c: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` (plain text, not a pattern)."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def replace_first(c: ColumnOrName, old: str, new: str) -> Column:
    """Replace only the first occurrence of the text ``old`` (Spark's ``replace`` changes all of them)."""
    pattern = r"(?s)\A(.*?)" + re.escape(old)
    replacement = "$1" + new.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), pattern, replacement)


def replace_first_newline(c: ColumnOrName, new: str = " ") -> Column:
    """Turn only the first newline into ``new``; later newlines stay."""
    return replace_first(c, "\n", new)


def extract_year(c: ColumnOrName) -> Column:
    """Calendar year of a date or timestamp (null stays null)."""
    return F.year(_col(c))


def json_fields(c: ColumnOrName, names: Sequence[str]) -> Column:
    """Read JSON members as text (numbers keep their written digits); missing members are null."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_json(_col(c), schema)


def array_element(c: ColumnOrName, position: int) -> Column:
    """1-based array subscript that is null past the end (never raises)."""
    return F.try_element_at(_col(c), F.lit(position))


def wide_decimal(c: ColumnOrName) -> Column:
    """Exact wide decimal of a number or numeric text; non-numeric text and NaN give null."""
    return _col(c).try_cast(WIDE_DECIMAL)


def decimal_fits(rounded: Column, precision: int, scale: int) -> Column:
    """True when an already rounded decimal fits ``decimal(precision, scale)``."""
    limit = Decimal(10) ** (precision - scale)
    return F.abs(rounded) < F.lit(limit).cast(WIDE_DECIMAL)


def to_stored_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` and cast; a value that does not fit becomes null."""
    rounded = F.round(_col(c).try_cast(WIDE_DECIMAL), scale)
    return F.when(decimal_fits(rounded, precision, scale), rounded.try_cast(DecimalType(precision, scale)))


def decimal_text(c: ColumnOrName) -> Column:
    """Plain decimal text without exponent or trailing zeros (``1118.62``, ``-999999999``)."""
    s = _col(c).try_cast(WIDE_DECIMAL).cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def week_start(c: ColumnOrName) -> Column:
    """The Monday on or before the date of a timestamp (null stays null)."""
    return F.date_trunc("week", _col(c).cast("timestamp_ntz")).cast("date")
