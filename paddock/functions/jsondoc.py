"""JSON document helpers built on Spark's variant type.

Documents are parsed once into a variant, fields are read as text and then
cast with ANSI rules, so numbers written as strings ("12") cast, and a value
that cannot be cast fails the job instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level keys that change on every fetch without changing the document.
VOLATILE_KEYS = ("cached", "timestampFlux")

# Stands after a document while it is parsed, to notice text that follows it.
END_MARK = "end of document"


# A JSON number with an exponent, as sign, whole digits, decimals and exponent.
EXPONENT_NUMBER = r"(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?[eE]([+-]?[0-9]{1,3})"

# The parts of a JSON text: strings, numbers with an exponent, other numbers and the rest.
JSON_PARTS = (r'"(?:[^"\\]++|\\[\s\S])*+"|' + EXPONENT_NUMBER + r'(?![-+.0-9eE])|[-+.0-9eE]+|[^-+.0-9eE"]+|"')


def as_object(doc: Column, path: str = "$") -> Column:
    """The variant at a path as a map of its top-level keys; NULL unless it is a JSON object."""
    return F.try_variant_get(doc, path, "map<string,variant>")


def without_keys(obj_map: Column, keys) -> Column:
    """Drop the given top-level keys from a map<string,variant>."""
    drop = set(keys)
    return F.map_filter(obj_map, lambda k, v: ~k.isin(*drop))


def object_json_without(doc: Column, keys) -> Column:
    """JSON text of an object variant without some top-level keys; NULL if not an object.

    Variant objects keep their keys sorted, so the text is canonical: key
    order, white space and string escapes of the source never show.
    """
    return F.to_json(without_keys(as_object(doc), keys))


def json_text(value: Column) -> Column:
    """JSON text of a variant fragment; a missing key or JSON null gives NULL."""
    return F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string")).otherwise(F.to_json(value))


def fields(doc: str, specs) -> list[Column]:
    """Typed columns read from a variant column, one per (name, JSON path, type).

    Values are first read as text, so numeric strings cast like numbers and a
    value that cannot be cast raises.  A missing key or JSON null gives NULL.
    The whole list is built as SQL expressions so a wide table costs one call
    per column when the plan is assembled.
    """
    out = []
    for name, path, spark_type in specs:
        text = f"variant_get(`{doc}`, '{path}', 'string')"
        sql = text if spark_type == "string" else f"CAST({text} AS {spark_type})"
        out.append(F.expr(f"{sql} AS `{name}`"))
    return out


def array_at(doc: Column, path: str) -> Column:
    """The array at a path as array<variant>; missing, null or non-array gives an empty array."""
    return F.coalesce(F.try_variant_get(doc, path, "array<variant>"), F.array().cast("array<variant>"))


def _written_out(part: Column) -> Column:
    """A number with an exponent without it: 1.5e3 as 1500, 2e-3 as 0.002."""
    sign, whole, decimals, exponent = (F.regexp_extract(part, EXPONENT_NUMBER, i) for i in range(1, 5))
    digits = F.concat(whole, decimals)
    point = F.length(whole) + exponent.cast("int")
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(-point, F.lit(0))), digits,
                      F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    split = F.greatest(point, F.lit(0))
    before = F.regexp_replace(F.concat(F.lit("0"), F.substring(padded, F.lit(1), split)), "^0+(?=[0-9])", "")
    after = F.regexp_replace(F.substring(padded, split + 1, F.length(padded)), "0+$", "")
    return F.concat(sign, before, F.when(after != "", F.concat(F.lit("."), after)).otherwise(F.lit("")))


def without_exponents(text: Column) -> Column:
    """JSON text whose numbers carry no exponent, so that equal numbers parse to equal values.

    The variant parser reads 1e2 as a floating-point number and 100 as an
    integer.  Only texts that may hold an exponent are taken apart.
    """
    parts = F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(0))
    rewritten = F.transform(parts, lambda p: F.when(p.rlike(f"^{EXPONENT_NUMBER}$"), _written_out(p)).otherwise(p))
    return F.when(text.rlike("[0-9][eE][-+]?[0-9]"), F.array_join(rewritten, "")).otherwise(text)


def parse_whole(text: Column) -> Column:
    """The text as a variant [document, end mark]; NULL unless the whole text is one JSON value.

    The variant parser stops after the first complete value and ignores what
    follows.  Inside an array with an end mark after it, anything that follows
    the document breaks the array or adds to it.  The document is read from the
    array by path: taking it out first would copy it once more.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), without_exponents(text), F.lit(f',"{END_MARK}"]')))
    # Filtering a one-element array names the parse once, so that no plan repeats it.
    whole = F.filter(F.array(listed), lambda d: (F.try_variant_get(d, "$[1]", "string") == END_MARK)
                     & F.try_variant_get(d, "$[2]", "variant").isNull())
    return F.try_element_at(whole, F.lit(1))
