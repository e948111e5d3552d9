"""JSON object payloads with the fields ``id`` and ``name``.

Ingest follows a strict object reader: one JSON object whose only fields are
``id`` and ``name``, each absent, null, a string, a number or a boolean; text
after the object is ignored and a repeated field keeps its last value.
Everything else is rejected with an error, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedflow.functions.text import is_utf8

# Reader options: no single quotes, no NaN/Infinity, malformed input captured in
# a corrupt-record column instead of failing the task.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}
OBJECT_FIELDS = ("id", "name")

ERR_NULL = "null payload"
ERR_EMPTY = "empty payload"
ERR_UTF8 = "invalid utf-8"
ERR_MALFORMED = "malformed json"
ERR_NOT_OBJECT = "not an object"
ERR_UNKNOWN = "unknown field"
ERR_NESTED = "nested value"


def ingest(value: Column | str) -> Column:
    """Struct (accepted, id, name, error) for a binary JSON payload."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    # One parse gives both each field's JSON kind (as a variant) and the
    # corrupt-record marker, one its text with all digits of a number; a last
    # pass lists the top-level keys.
    fields = F.from_json(text, "id VARIANT, name VARIANT, _corrupt STRING", STRICT_JSON)
    texts = F.from_json(text, "id STRING, name STRING", {k: v for k, v in STRICT_JSON.items() if not k.startswith("column")})
    keys = F.json_object_keys(text)
    unknown = F.exists(keys, lambda k: ~k.isin(*OBJECT_FIELDS))

    def field_text(name: str) -> Column:
        # The reader rewrites a negative zero and numbers beyond a double; their text is taken from the payload.
        rewritten = texts[name].isin("0", "Infinity", "-Infinity", '"Infinity"', '"-Infinity"') & (F.schema_of_variant(fields[name]) != "STRING")
        literals = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*)'), F.lit(1))
        return F.when(rewritten, F.coalesce(F.try_element_at(literals, F.lit(-1)), texts[name])).otherwise(texts[name])

    def nested(c: Column) -> Column:
        s = F.schema_of_variant(c)
        return F.coalesce(s.startswith("OBJECT") | s.startswith("ARRAY"), F.lit(False))

    error = (F.when(v.isNull(), F.lit(ERR_NULL))
             .when(F.octet_length(v) == 0, F.lit(ERR_EMPTY))
             .when(~is_utf8(v), F.lit(ERR_UTF8))
             .when(fields.isNull() | fields["_corrupt"].isNotNull(), F.lit(ERR_MALFORMED))
             .when(keys.isNull(), F.lit(ERR_NOT_OBJECT))
             .when(unknown, F.lit(ERR_UNKNOWN))
             .when(nested(fields["id"]) | nested(fields["name"]), F.lit(ERR_NESTED)))
    ok = error.isNull()
    return F.struct(ok.alias("accepted"), F.when(ok, field_text("id")).alias("id"),
                    F.when(ok, field_text("name")).alias("name"), error.alias("error"))


def export(obj: Column) -> Column:
    """Canonical JSON text of an (id, name) struct; the text 'null' for a null object."""
    return F.when(obj.isNull(), F.lit("null")).otherwise(F.to_json(obj, {"ignoreNullFields": "false"}))
