"""Validation of raw JSON Lines against a fixed record schema.

Every raw line gets one of three statuses:

* ``ok``: the line holds one JSON object (surrounding white space and any text
  after the closing brace are ignored) whose required fields are all present,
  non-null and of the right type;
* ``malformed``: not a JSON object (blank, truncated, single-quoted, trailing
  comma, bare array, ...) or a present field of the wrong type;
* ``incomplete``: a well-formed object with a required field missing or null.

The line is parsed once with Spark's JSON reader (``from_json``) in permissive
mode with a corrupt-record column; everything else is plain column logic, so
the whole check stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.schemas import BUSINESS_SCHEMA, RAW_REVIEW_SCHEMA, VOTE_KEYS

OK, MALFORMED, INCOMPLETE = "ok", "malformed", "incomplete"

CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes, no bare NaN/Infinity tokens, no comments or
# unquoted names (the last two are already Spark's defaults).
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# JSON insignificant white space.
JSON_SPACE = " \t\n\r"


@dataclass(frozen=True)
class RecordKind:
    """How one kind of raw record is parsed, checked and flattened."""

    name: str
    schema: T.StructType
    # Leaf paths that must be present and non-null.
    required: tuple[str, ...]
    # Double fields: Spark also accepts the strings "NaN"/"Infinity" for them,
    # which a JSON number can never be, so a NaN marks a mistyped field.
    doubles: tuple[str, ...]
    # String fields: Spark's reader renders any JSON value as text, so values
    # that could come from a boolean, object or array are re-checked.
    strings: tuple[str, ...]
    # Output columns as (name, path in the parsed struct).
    columns: tuple[tuple[str, str], ...]

    @property
    def parse_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(CORRUPT, T.StringType())])


BUSINESS = RecordKind(
    name="business",
    schema=BUSINESS_SCHEMA,
    required=tuple(BUSINESS_SCHEMA.fieldNames()),
    doubles=("latitude", "longitude"),
    strings=("business_id", "name", "full_address", "city", "state"),
    columns=tuple((c, c) for c in BUSINESS_SCHEMA.fieldNames()),
)

REVIEW = RecordKind(
    name="review",
    schema=RAW_REVIEW_SCHEMA,
    required=("review_id", "business_id", "user_id", "stars", "date", "text", "votes")
    + tuple(f"votes.{k}" for k in VOTE_KEYS),
    doubles=(),
    strings=("review_id", "business_id", "user_id", "date", "text"),
    columns=(
        ("review_id", "review_id"),
        ("business_id", "business_id"),
        ("user_id", "user_id"),
        ("stars", "stars"),
        ("date", "date"),
        ("text", "text"),
    )
    + tuple((f"{k}_votes", f"votes.{k}") for k in VOTE_KEYS),
)


def _field(rec: str, path: str) -> Column:
    return F.col(f"{rec}.{path}")


def status_of(value: Column, rec: str, kind: RecordKind, typed: str | None = None) -> Column:
    """Status expression over the raw line ``value``, its parsed struct column
    ``rec`` and, when given, its variant-typed string fields ``typed``."""
    starts_object = F.ltrim(value, F.lit(JSON_SPACE)).startswith("{")
    malformed = (
        ~F.coalesce(starts_object, F.lit(False))
        | F.col(rec).isNull()
        | _field(rec, CORRUPT).isNotNull()
    )
    for d in kind.doubles:
        malformed = malformed | F.coalesce(F.isnan(_field(rec, d)), F.lit(False))
    if typed is not None:
        malformed = malformed | _non_text(typed, kind)
    incomplete = F.lit(False)
    for path in kind.required:
        incomplete = incomplete | _field(rec, path).isNull()
    return F.when(malformed, F.lit(MALFORMED)).when(incomplete, F.lit(INCOMPLETE)).otherwise(F.lit(OK))


def _looks_typed(rec: str, kind: RecordKind) -> Column:
    """A string field whose text could come from a JSON boolean, object or
    array (``true``, ``false``, or text starting with ``{`` or ``[``)."""
    looks = F.lit(False)
    for f in kind.strings:
        v = _field(rec, f)
        looks = looks | F.coalesce(v.isin("true", "false") | v.startswith("{") | v.startswith("["), F.lit(False))
    return looks


def _typed_parse(value: Column, kind: RecordKind) -> Column:
    """The string fields parsed as variants, which keep their JSON type."""
    schema = T.StructType([T.StructField(f, T.VariantType()) for f in kind.strings])
    return F.from_json(value, schema, JSON_OPTIONS)


def _non_text(typed: str, kind: RecordKind) -> Column:
    wrong = F.lit(False)
    for f in kind.strings:
        t = F.schema_of_variant(F.col(f"{typed}.{f}"))
        wrong = wrong | F.coalesce(
            t.startswith("BOOLEAN") | t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(False)
        )
    return wrong


#: How Spark writes a JSON number that it puts into a string field, if that may
#: differ from the number's own text: fractions, exponents and zeros.
RENDERED_NUMBER = r"^-?(0|[0-9]+\.[0-9]+(E-?[0-9]+)?)\z"


def as_written(value: Column, rec: str, path: str) -> Column:
    """A field of the record; a number in a string field keeps the text that it
    has in the line, such as ``7.50``."""
    field = _field(rec, path)
    literal = F.regexp_extract(value, rf'"{path}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(field.rlike(RENDERED_NUMBER) & (literal != ""), literal).otherwise(field)


def classify(lines: DataFrame, kind: RecordKind, value_col: str = "value") -> DataFrame:
    """Add ``status`` and the typed record fields to a DataFrame of raw lines.

    The input keeps all its columns.  Record fields are only meaningful where
    ``status == 'ok'``.  Both parses run inside generators: filters placed
    above (for example ``status = 'ok'``) are then not rewritten into extra
    copies of the parse, and the status logic stays in whole-stage code
    generation.  The second, variant-typed parse only runs for the rare rows
    whose string fields look like a boolean, object or array, to tell those
    (malformed) from genuine strings.
    """
    rec, typed = "_rec", "_typed"
    value = F.col(value_col)
    parsed = lines.select(
        "*", F.explode(F.array(F.from_json(value, kind.parse_schema, JSON_OPTIONS))).alias(rec)
    )
    checked = parsed.select(
        "*", F.explode(F.array(F.when(_looks_typed(rec, kind), _typed_parse(value, kind)))).alias(typed)
    )
    return checked.select(
        *[F.col(c) for c in lines.columns],
        status_of(value, rec, kind, typed).alias("status"),
        *[(as_written(value, rec, path) if path in kind.strings else _field(rec, path)).alias(name) for name, path in kind.columns],
    )


def record_columns(kind: RecordKind) -> list[str]:
    return [name for name, _ in kind.columns]
