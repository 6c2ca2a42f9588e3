"""Text column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet readers treat as missing values (pandas' default NA strings).
NULL_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# All characters that are white space in Unicode, tabs and line breaks included.
WHITESPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
ANY_WHITESPACE = r"(?U)\s"
NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{N}]"
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"
# A trailing parenthesised part of a header, such as the currency in "Rate (QAR)".
TRAILING_PARENS = r"\([^()]*\)\s*$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace; tabs and line breaks included."""
    return F.trim(col_(c), F.lit(WHITESPACE))


def is_null_marker(c) -> Column:
    return col_(c).isin(NULL_MARKERS)


def marker_to_null(c) -> Column:
    """Null for missing-value markers, the text unchanged otherwise."""
    c = col_(c)
    return F.when(~c.isin(NULL_MARKERS), c)


def alnum_lower(c) -> Column:
    """Lower-case and keep only Unicode letters and digits."""
    return F.regexp_replace(F.lower(col_(c)), NOT_LETTER_OR_DIGIT, "")


def header_key(c) -> Column:
    """Header text as matched against the field vocabulary: no trailing parenthesised part,
    lower-case, letters and digits only."""
    return alnum_lower(F.regexp_replace(col_(c), TRAILING_PARENS, ""))


def tokens(c) -> Column:
    """Maximal runs of Unicode letters and digits of the lower-cased text, in order."""
    return F.filter(F.split(F.lower(col_(c)), TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def starts_with_letter(c) -> Column:
    return F.coalesce(col_(c).rlike(r"^\p{L}"), F.lit(False))


def file_stem(c) -> Column:
    """File name with every '.xlsx', then every '.xls', removed (case-sensitive)."""
    return F.replace(F.replace(col_(c), F.lit(".xlsx"), F.lit("")), F.lit(".xls"), F.lit(""))


def last_path_part(c) -> Column:
    return F.element_at(F.split(col_(c), "/"), -1)


def utf16_length(c) -> Column:
    """Length in UTF-16 code units, as database NVARCHAR limits count it."""
    return (F.octet_length(F.encode(col_(c), "UTF-16LE")) / 2).cast("int")


def store_key(c) -> Column:
    """Key safe for a key-value store: '/', '\\', '#', '?', tab, CR and LF become '_';
    empty becomes 'default'; at most 1000 characters."""
    t = F.translate(col_(c), "/\\#?\t\r\n", "_______")
    return F.substring(F.when(t == "", F.lit("default")).otherwise(t), 1, 1000)


def search_key(c) -> Column:
    """Document key for the search index: anything but ASCII letters, digits, '_', '-', '=' becomes '_'."""
    return F.regexp_replace(col_(c), r"[^A-Za-z0-9_\-=]", "_")


def normalize_unit(c) -> Column:
    """Unit spelling folded for grouping: trimmed, lower-case, superscript 2 and 3 as digits;
    null, '', 'nan' and 'n/a' give ''."""
    u = F.translate(F.lower(strip_ws(c)), "²³", "23")
    return F.when(u.isNull() | u.isin("", "nan", "n/a"), F.lit("")).otherwise(u)


def normalize_description(c) -> Column:
    """Description folded for grouping like work: its tokens joined by single spaces."""
    return F.array_join(tokens(c), " ")
