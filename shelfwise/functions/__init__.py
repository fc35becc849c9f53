"""Column functions: cleaning, text keys and display formatting."""

from shelfwise.functions.clean import (
    clean_author,
    clean_float,
    clean_int,
    coerce_numeric,
    discount_int,
    discount_pct,
    discount_tenths,
    product_link,
    pub_month,
    pub_year,
    pub_ym,
    ustrip,
)
from shelfwise.functions.text import normalize_key, normalize_text, search_term

__all__ = [
    "clean_author", "clean_float", "clean_int", "coerce_numeric", "discount_int",
    "discount_pct", "discount_tenths", "product_link", "pub_month", "pub_year", "pub_ym",
    "ustrip", "normalize_key", "normalize_text", "search_term",
]
