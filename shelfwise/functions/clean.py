"""Column cleaning: numbers, credits, links, discounts and publication dates.

All functions take and return ``Column`` objects built from JVM-side expressions, so
they stay inside whole-stage code generation. Only ASCII digits count as digits, and
white space is Unicode white space, as in Python's ``str.strip``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode white space as Python's str.isspace() sees it (Java's (?U)\s plus the
# four ASCII information separators).
_WS = r"[\s\x1c-\x1f]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode white space (null stays null)."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+|{_WS}+\z", "")


def clean_int(c: ColumnOrName) -> Column:
    """Join every ASCII digit of the text into a long; 0 for null, no digits or overflow."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def clean_float(c: ColumnOrName) -> Column:
    """The first ASCII number, with an optional fraction, as a double; 0.0 otherwise."""
    first = F.regexp_extract(_col(c), r"[0-9]+(?:\.[0-9]+)?", 0)
    return F.coalesce(first.try_cast("double"), F.lit(0.0))


def clean_author(c: ColumnOrName) -> Column:
    """Strip a credit line, then drop a final ' 저' and after that a final ' 등저', once each."""
    stripped = ustrip(c)
    no_by = F.regexp_replace(stripped, rf"(?U){_WS}+저\z", "")
    return F.regexp_replace(no_by, rf"(?U){_WS}+등저\z", "")


def credited_people(c: ColumnOrName) -> Column:
    """Everyone a credit line names, as structs of ``person`` and ``role``, each once.

    Parts are separated by '/'. Words at the end of a part tell the role: with 역 (translated by)
    it names translators, with 저, 등저, 외 (by, by and others) or none it names authors.
    """
    ending = rf"(?U)({_WS}+(등저|저|역|외))+\z"

    def people(part: Column) -> Column:
        role = F.when(F.regexp_extract(part, ending, 0).contains("역"), "translator").otherwise("author")
        names = F.transform(F.split(F.regexp_replace(part, ending, ""), ","), ustrip)
        return F.transform(F.filter(names, lambda name: name != ""),
                           lambda name: F.struct(name.alias("person"), role.alias("role")))

    return F.array_distinct(F.flatten(F.transform(F.split(_col(c), "/"), lambda part: people(ustrip(part)))))


def publisher_name(c: ColumnOrName) -> Column:
    """A publisher's name without surrounding white space and a leading (주), the sign of a company; '' for null."""
    return F.coalesce(F.regexp_replace(ustrip(c), rf"(?U)^\(주\){_WS}*", ""), F.lit(""))


def coerce_numeric(c: ColumnOrName) -> Column:
    """Read a plain signed decimal number and truncate it toward zero; 0 on any failure.

    '12.7' gives 12, '-3.9' gives -3; '12,345', '12d', letters and values outside the
    long range give 0. Truncation keeps the integer part of the text itself, so no
    binary rounding is involved.
    """
    t = ustrip(c)
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    parsed = F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), whole.try_cast("long"))
    return F.coalesce(parsed, F.lit(0).cast("long"))


def product_link(goods_no: ColumnOrName, prefix: str) -> Column:
    """Prefix plus the product number as a whole decimal number; '' when it is not one."""
    g = _col(goods_no)
    number = F.when(g.rlike(r"^[+-]?[0-9]+\z"), g.try_cast("long"))
    return F.coalesce(F.concat(F.lit(prefix), number.cast("string")), F.lit(""))


def discount_tenths(list_price: ColumnOrName, sale_price: ColumnOrName) -> Column:
    """Discount in tenths of a percent, rounded half away from zero, exact in integers.

    With d = list - sale: sign(d) * floor((2000|d| + list) / (2 list)) when list > 0,
    else 0. Integer arithmetic avoids binary rounding of values such as 9.95.
    """
    lp, sp = _col(list_price).cast("long"), _col(sale_price).cast("long")
    d = F.try_subtract(lp, sp)
    num = F.try_add(F.try_multiply(F.abs(d), F.lit(2000).cast("long")), lp)
    den = F.try_multiply(lp, F.lit(2).cast("long"))
    # Both operands are non-negative, so truncating division is the floor.
    magnitude = F.call_function("div", num, den)
    exact = F.when(d < 0, -magnitude).otherwise(magnitude)
    # Prices near the long range overflow that form; decimals hold it.
    wide_lp = lp.cast("decimal(20,0)")
    wide_d = wide_lp - sp.cast("decimal(20,0)")
    wide_num, wide_den = F.abs(wide_d) * 2000 + wide_lp, wide_lp * 2
    whole = ((wide_num - wide_num % wide_den) / F.when(wide_den > 0, wide_den)).try_cast("long")
    wide = F.when(wide_d < 0, -whole).otherwise(whole)
    return F.when(lp > 0, F.coalesce(exact, wide)).otherwise(F.lit(0).cast("long"))


def discount_pct(tenths: ColumnOrName) -> Column:
    """Discount percentage to one decimal, from tenths."""
    return _col(tenths).cast("double") / F.lit(10.0)


def discount_int(tenths: ColumnOrName) -> Column:
    """Whole-number discount: the one-decimal percentage truncated toward zero."""
    t = _col(tenths)
    return F.call_function("div", t, F.lit(10).cast("long")).try_cast("int")


_YM = rf"([0-9]{{4}})년(?U){_WS}*([0-9]{{1,2}})월"


def pub_year(c: ColumnOrName) -> Column:
    """The first four consecutive ASCII digits as an int; null when there are none."""
    return F.nullif(F.regexp_extract(_col(c), "([0-9]{4})", 1), F.lit("")).try_cast("int")


def pub_month(c: ColumnOrName) -> Column:
    """Month of the first 'YYYY년 M월' form (not range-checked); null otherwise."""
    return F.nullif(F.regexp_extract(_col(c), _YM, 2), F.lit("")).try_cast("int")


def pub_ym(c: ColumnOrName) -> Column:
    """'YYYY-MM' of the first 'YYYY년 M월' form, month zero-padded; null otherwise."""
    year = F.nullif(F.regexp_extract(_col(c), _YM, 1), F.lit(""))
    month = F.regexp_extract(_col(c), _YM, 2)
    return F.when(year.isNotNull(), F.concat(year, F.lit("-"), F.lpad(month, 2, "0")))
