"""Column functions over JSON documents held as Spark ``VARIANT`` values.

Every function here returns a :class:`~pyspark.sql.Column` built from
built-in Spark SQL expressions, so evaluation never calls Python per row.
They encode the reading rules the models share:

* a missing path step, an index out of range and JSON ``null`` all read as
  SQL ``NULL``;
* *string* readers accept only JSON strings, *text* readers also render
  numbers and booleans (numbers in plain decimal without trailing
  fractional zeros);
* dates are read from text that starts with ``yyyy-mm-dd`` (any time or
  offset after it is ignored), or is ``yyyy-mm`` or ``yyyy`` (first day of
  the period); anything else gives ``NULL`` rather than failing the job.

Inputs are SQL expressions given as text (a column name such as
``"entry"``, or an expression such as ``"get(addresses, 0)"``).  Each
function composes SQL text and makes one column from it; the ``*_sql``
variants return the text for further composition.  Building a model with
dozens of such columns then costs one call per column instead of one per
sub-expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that make Spark's JSON reader strict JSON (RFC 8259), apart from
# duplicate object keys, which it tolerates.  Used to tell a syntax error
# from a duplicate key when the strict VARIANT parser rejects a document.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# JSON white space, the only characters allowed around a document.
_JSON_SPACE = "[ \\t\\n\\r]*"

# Regex over Spark's compact ``to_json`` output: strings are matched whole
# (group 1) so that digits inside them are never touched; otherwise a
# number's redundant fractional zeros are dropped.
_CANONICAL_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d+)(?:\.0+|(\.\d*[1-9])0+)(?=[,}\]]|$)'

# The same text cut into strings, numbers written with an exponent, and the rest.
_EXPONENT_NUMBER = r"-?\d+(?:\.\d+)?[eE][+-]?\d+"
# Where such a number stands as a value; other digits around an "e", as in ids, are part of strings.
_EXPONENT_VALUE = r'(?:^|":|[\[,])' + _EXPONENT_NUMBER + r"(?:[,}\]]|$)"
_JSON_PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|' + _EXPONENT_NUMBER + r'|-?\d+(?:\.\d+)?|[^"\d-]++|-'

# Integer and boolean VARIANT types, whose text form is already plain.
_PLAIN_KINDS = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'BOOLEAN')"


def lit_sql(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# --- SQL text builders --------------------------------------------------------


def node_sql(v: str, path: str | None = None) -> str:
    return v if path in (None, "$") else f"try_variant_get({v}, {lit_sql(path)})"


def string_sql(v: str, path: str | None = None) -> str:
    n = node_sql(v, path)
    return f"(CASE WHEN schema_of_variant({n}) = 'STRING' THEN try_variant_get({n}, '$', 'string') END)"


def plain_number_sql(double: str) -> str:
    """A double's digits without an exponent; no finite double has more than 340 places."""
    return f"format_number({double}, concat('0.', repeat('#', 340)))"


def text_sql(v: str, path: str | None = None) -> str:
    n = node_sql(v, path)
    kind = f"schema_of_variant({n})"
    as_text = f"try_variant_get({n}, '$', 'string')"
    plain_double = plain_number_sql(f"try_variant_get({n}, '$', 'double')")
    return (
        f"(CASE WHEN {kind} = 'STRING' THEN {as_text}"
        f" WHEN {kind} IN ('DOUBLE', 'FLOAT') THEN coalesce({plain_double}, {as_text})"
        f" WHEN startswith({kind}, 'DECIMAL') OR {kind} IN {_PLAIN_KINDS} THEN {as_text} END)"
    )


def text_date_sql(s: str) -> str:
    return (
        f"(CASE WHEN {s} RLIKE '^\\\\d{{4}}-\\\\d{{2}}-\\\\d{{2}}' THEN try_to_date(substring({s}, 1, 10), 'yyyy-MM-dd')"
        f" WHEN {s} RLIKE '^\\\\d{{4}}-\\\\d{{2}}$' THEN try_to_date(concat({s}, '-01'), 'yyyy-MM-dd')"
        f" WHEN {s} RLIKE '^\\\\d{{4}}$' THEN try_to_date(concat({s}, '-01-01'), 'yyyy-MM-dd') END)"
    )


def date_sql(v: str, path: str | None = None) -> str:
    return text_date_sql(string_sql(v, path))


def double_sql(v: str, path: str | None = None) -> str:
    return f"try_variant_get({node_sql(v, path)}, '$', 'double')"


def present_sql(v: str, path: str | None = None) -> str:
    n = node_sql(v, path)
    return f"({n} IS NOT NULL AND NOT coalesce(is_variant_null({n}), false))"


def list_sql(v: str, path: str | None = None) -> str:
    n = node_sql(v, path)
    return (
        f"coalesce(try_variant_get({n}, '$', 'array<variant>'), "
        f"map_values(try_variant_get({n}, '$', 'map<string,variant>')))"
    )


def array_sql(v: str, path: str | None = None) -> str:
    return f"try_variant_get({node_sql(v, path)}, '$', 'array<variant>')"


def keyed_min_sql(items: str, key_path: str, key: str, value_path: str) -> str:
    matching = f"filter({items}, e -> {string_sql('e', key_path)} = {lit_sql(key)})"
    return f"array_min(transform({matching}, e -> {text_sql('e', value_path)}))"


# --- columns ------------------------------------------------------------------


def node(v: str, path: str | None = None) -> Column:
    """The VARIANT at ``path`` (``$.a[0].b`` syntax), or NULL."""
    return F.expr(node_sql(v, path))


def json_string(v: str, path: str | None = None) -> Column:
    """The value when it is a JSON string, else NULL (numbers do not count)."""
    return F.expr(string_sql(v, path))


def json_text(v: str, path: str | None = None) -> Column:
    """A scalar as text: strings as written, numbers in plain decimal without
    trailing fractional zeros, booleans as ``true``/``false``.  NULL for
    missing values, JSON null, objects and arrays."""
    return F.expr(text_sql(v, path))


def json_double(v: str, path: str | None = None) -> Column:
    """A number as a 64-bit float, NULL when absent or not convertible."""
    return F.expr(double_sql(v, path))


def text_date(s: str) -> Column:
    """Calendar date of ISO text: ``yyyy-mm-dd...`` (time and offset ignored,
    so no time-zone shift), ``yyyy-mm`` or ``yyyy`` (first day); impossible
    dates and other text give NULL."""
    return F.expr(text_date_sql(s))


def json_date(v: str, path: str | None = None) -> Column:
    """Date of a JSON string by :func:`text_date`; non-strings give NULL."""
    return F.expr(date_sql(v, path))


def present(v: str, path: str | None = None) -> Column:
    """True when the path holds a value other than JSON null."""
    return F.expr(present_sql(v, path))


def as_list(v: str, path: str | None = None) -> Column:
    """Elements of an array; an object counts as the list of its member
    values.  NULL when absent, JSON null or a scalar."""
    return F.expr(list_sql(v, path))


def as_array(v: str, path: str | None = None) -> Column:
    """Elements of a JSON array only; NULL for anything else."""
    return F.expr(array_sql(v, path))


def keyed_min(items: str, key_path: str, key: str, value_path: str) -> Column:
    """Least text (byte order) of ``value_path`` over the elements whose
    string at ``key_path`` equals ``key`` exactly; NULL when none matches.

    This is the per-row half of a pivot: rows are later combined with
    ``F.min``, which is associative, so the pivot aggregates partially
    before any shuffle."""
    return F.expr(keyed_min_sql(items, key_path, key, value_path))


def canonical_json(v: str) -> Column:
    """Canonical text of a JSON value: keys sorted, no white space, numbers
    without exponents and redundant fractional zeros.  Two documents are the same JSON
    value exactly when their canonical texts are equal."""
    text = F.to_json(F.expr(v))
    plain = lambda x: F.when(x.rlike(f"^{_EXPONENT_NUMBER}$"), F.call_function("format_number", x.cast("double"), F.lit("0." + "#" * 340))).otherwise(x)
    pieces = F.transform(F.regexp_extract_all(text, F.lit(_JSON_PIECES), F.lit(0)), plain)
    text = F.when(text.rlike(_EXPONENT_VALUE), F.array_join(pieces, "")).otherwise(text)
    return F.regexp_replace(text, _CANONICAL_NUMBER, "$1$2$3")


def first_char(text: Column) -> Column:
    """First character after leading JSON white space ('{' object, '[' array)."""
    return F.regexp_extract(text, "^" + _JSON_SPACE + "(.)", 1)
