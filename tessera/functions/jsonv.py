"""JSON access through Spark's VARIANT type.

``try_parse_json`` parses a document once into a binary variant; fields are
then read without re-parsing, and the JSON type of each value (object,
string, integer, ...) stays known, which plain ``from_json`` into strings
loses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON integer kinds as reported by schema_of_variant.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# JSON non-integer number kinds.
FRACTION_KINDS = ("DOUBLE", "FLOAT")


_END = "end of text"


def parse_json_or_null(text: Column) -> Column:
    """Variant of ``text``, or NULL when it is not one JSON value with nothing but blanks around it."""
    # The parser stops after the first complete value.  In an array with an end mark
    # behind the text, anything that follows the value moves or hides the mark.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    # the lambda binds the parsed value, so that it is parsed once
    return F.get(F.transform(F.array(wrapped), lambda w: F.when(
        F.try_variant_get(w, "$[1]", "string") == _END, F.try_variant_get(w, "$[0]", "variant"))), 0)


def quote_numbers(text: Column) -> Column:
    """JSON text with every number as a string, so that 12.50 and 1e3 keep their written form.

    Each match starts where the last one ended and takes whole strings and other
    text up to a number, then the number.
    """
    between = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    return F.regexp_replace(text, between + r"(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def number_as_written(raw: Column, quoted: Column) -> Column:
    """``quoted`` (from :func:`quote_numbers`) where the field itself is a number, else ``raw``."""
    return F.when(quoted.rlike(r"^-?[0-9][0-9.eE+-]*$"), quoted).otherwise(raw)


def json_path(v: Column, path: str) -> Column:
    """Variant at ``path``; NULL when absent (JSON null stays a variant null)."""
    return F.try_variant_get(v, path, "variant")


def json_kind(v: Column) -> Column:
    """JSON type name of a variant: OBJECT..., ARRAY..., STRING, BIGINT, VOID (null), ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def is_json_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def json_text(v: Column, path: str) -> Column:
    """Field as text: strings unquoted, numbers and booleans as text, objects as JSON."""
    return F.try_variant_get(v, path, "string")


def json_text_or_empty(v: Column, path: str) -> Column:
    """Like :func:`json_text` with absent or JSON null giving the empty string."""
    return F.coalesce(json_text(v, path), F.lit(""))


def is_number_or_digits(v: Column) -> Column:
    """True for any JSON number, or a string of digits."""
    kind = json_kind(v)
    as_text = F.try_variant_get(v, "$", "string")
    return F.coalesce(
        kind.isin(*INTEGER_KINDS, *FRACTION_KINDS)
        | kind.startswith("DECIMAL")
        | ((kind == "STRING") & as_text.rlike(r"^[0-9]+$")),
        F.lit(False),
    )


def number_as_long(v: Column) -> Column:
    """A JSON number or digit string as a long (fractions floored); NULL if unusable."""
    kind = json_kind(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (
        F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
        .when(kind.startswith("DECIMAL") | kind.isin(*FRACTION_KINDS),
              F.floor(F.try_variant_get(v, "$", "double")).try_cast("bigint"))
        .when((kind == "STRING") & as_text.rlike(r"^[0-9]+$"), as_text.try_cast("bigint"))
    )
