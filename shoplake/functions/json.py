"""JSON extraction with the store's scalar rule.

A document is parsed once into a ``VARIANT`` (binary, self-describing) and fields are
read from it without re-parsing. The scalar rule: the value at a top-level key as text
(numbers as written, strings unquoted, booleans ``true``/``false``); NULL when the document is
NULL or not valid JSON, or the key is missing, JSON null, an object or an array.

A VARIANT holds numbers by value, which loses how they were written: ``19.90`` would come back as
``19.9`` and a long id rounded. So each number outside strings is turned into a marked string
before parsing, and the mark is taken off when the scalar is read.

Marking takes most of the time, so staging reads a document as plain strings first. That gives the
same texts unless a number is written with a point, an exponent or as ``-0``, a wanted value is an
object or array, or the document is not valid; only such documents take the way through a VARIANT.

Views that are stored as text need the rule in SQL, so functions that start from a column's text
are built from SQL; those for parsed values also exist as Column functions.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A character that Unicode reserves for use inside programs, so no text has it.
MARK = "﷐"
# What precedes the next number (other text, whole strings), and the number; keys are no numbers.
_NUMBER = (r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?![\w.+-]|\s*:)')
# A number after a key that would not come back as written from a parser that reads its value.
_REWRITTEN = r":\s*+-?+(?:\d++[.eE]|(?<=-)0)"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let an object that names a key twice be valid JSON, with the last value (not so by default)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_sql(text: str) -> str:
    """SQL that turns the JSON text of an SQL expression into a VARIANT, see ``parse_json_text``."""
    marked = f"""regexp_replace({text}, r'{_NUMBER}', '$1"{MARK}$2"')"""
    # The parser stops after the first value; as an array's only element it has to be all there is.
    # The lambda has the text parsed once, where plain SQL would repeat it for each mention.
    only = "CASE WHEN try_variant_get(v, '$[1]', 'variant') IS NULL THEN try_variant_get(v, '$[0]', 'variant') END"
    return f"transform(array(try_parse_json('[' || {marked} || ']')), v -> {only})[0]"


def json_scalar_sql(value: str) -> str:
    """SQL for the text of a VARIANT by the scalar rule."""
    return f"CASE WHEN NOT schema_of_variant({value}) RLIKE '^(OBJECT|ARRAY)' THEN ltrim('{MARK}', try_variant_get({value}, '$', 'string')) END"


def json_fields_sql(doc: str, keys: list[str]) -> str:
    """SQL for a struct with the VARIANTs at several keys, so that an object is searched once."""
    return f"try_variant_get({doc}, '$', 'struct<{','.join(f'`{k}`:variant' for k in keys)}>')"


def json_texts_sql(text: str, keys: list[str], many: bool = False) -> str:
    """SQL for a struct with the texts at several keys of a JSON object by the scalar rule.

    With ``many`` the JSON text is an array and the result has one struct for each element; NULL
    when it is no array.
    """
    scalars = ", ".join(f"'{k}', {json_scalar_sql(f'f.`{k}`')}" for k in keys)

    def exact(doc: str) -> str:
        return f"transform(array({json_fields_sql(doc, keys)}), f -> named_struct({scalars}))[0]"

    parsed = parse_json_sql(text)
    slow = f"transform(try_variant_get({parsed}, '$', 'array<variant>'), e -> {exact('e')})" if many else exact(parsed)
    fields = f"struct<{','.join(f'`{k}`:string' for k in keys)}>"
    # The text is an array's only element for the reason given in parse_json_sql.
    plain = f"""from_json('{{"v":[' || {text} || ']}}', 'v array<{f"array<{fields}>" if many else fields}>, broken string',
        map('columnNameOfCorruptRecord', 'broken', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    nested = " OR ".join(f"startswith(i.`{k}`, '{c}')" for k in keys for c in "{[")
    nested = f"exists({'p.v[0]' if many else 'p.v'}, i -> coalesce({nested}, false))"
    return f"""CASE WHEN {text} RLIKE r'{_REWRITTEN}' THEN {slow}
    ELSE transform(array({plain}), p -> CASE WHEN p.broken IS NULL AND size(p.v) = 1 AND NOT coalesce({nested}, false) THEN p.v[0] ELSE {slow} END)[0] END"""


def parse_json_text(text: str) -> Column:
    """JSON text in a column to a VARIANT; NULL for NULL or invalid text, also for text after the value."""
    return F.expr(parse_json_sql(f"`{text}`"))


def _scalar_text(value: Column) -> Column:
    """A VARIANT by the scalar rule."""
    return F.when(~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.ltrim(F.try_variant_get(value, "$", "string"), F.lit(MARK)))


def _path(key: str) -> str:
    return f"$.{key}" if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"


def json_scalar(doc: Column, key: str) -> Column:
    """Scalar at ``key`` of a parsed document (see module doc); NULL for objects and arrays."""
    return _scalar_text(F.variant_get(doc, _path(key), "variant"))


def json_is_number(doc: Column, key: str) -> Column:
    """True when the value at ``key`` is a JSON number, not a string that looks like one."""
    return F.coalesce(F.try_variant_get(doc, _path(key), "string").startswith(MARK), F.lit(False))


def json_is_object(doc: Column) -> Column:
    """True when a parsed document is a JSON object, false otherwise (NULL document gives false)."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def json_array(doc: Column) -> Column:
    """The elements of a parsed JSON array as ``array<variant>``; NULL unless the document is an array."""
    return F.try_variant_get(doc, "$", "array<variant>")


def json_is_array(doc: Column) -> Column:
    """True when a parsed document is a JSON array."""
    return json_array(doc).isNotNull()
