"""Reading a message body as a host sample.

A body is a valid sample when it is one JSON object, strings double-quoted,
holding the keys ``oracle_sid``, ``hostname``, ``metric_type``,
``metric_value`` and ``metric_tm`` spelt exactly so, each a string, a number
or null.  Other keys are ignored.  A valid body gives each field's value as
text: strings unchanged, numbers as written (``90.0`` stays ``90.0``), null
as null.

Every body is parsed once into a struct of five text fields; the parser skips
all other keys.  That text is the answer for any valid body, but it cannot
tell a missing key from JSON null, or the boolean ``true`` from the string
``"true"``, or an object from a string holding ``{``.  So a body is checked
precisely (parsed again with each field as a typed variant) only when one of
its fields reads as null, ``true``, ``false``, or starts with ``{`` or ``[``.
Such bodies are a small minority, and ``CASE`` runs the second parse only for
them.

The JSON reader stops after the first value and ignores what follows.  So the body
is parsed as the only element of an array inside another object, where text after its
closing brace breaks that object.  Only a body that itself holds ``]`` could close the
array early; such a body must also stand as a field's value, where ``]`` closes nothing.

The reader also rewrites numbers (``90.10`` to ``90.1``).  A body with a field that
looks rewritten is read once more with all its numbers in quotes, as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostalerts.constants import SAMPLE_FIELDS

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A number as the JSON reader writes it when it may have been spelt otherwise.
_REWRITTEN = r'^(0|-?[0-9]+[.][0-9]+(E-?[0-9]+)?|"?-?Infinity"?)$'
# What stands before the next number outside strings, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _schema(fields: tuple[str, ...], kind: str) -> str:
    return "STRUCT<" + ", ".join(f"`{n}`: {kind}" for n in fields) + ">"


def _is_scalar_or_null(kind: Column) -> Column:
    return ~((kind == F.lit("BOOLEAN")) | kind.startswith("OBJECT") | kind.startswith("ARRAY"))


def _ambiguous(text: Column) -> Column:
    return (
        text.isNull()
        | text.isin("true", "false")
        | text.startswith("{")
        | text.startswith("[")
    )


def single_object(raw: Column, schema: str) -> Column:
    """``raw`` read as ``schema``, as ``struct<body: array<schema>, end: int>``."""
    wrapped = F.concat(F.lit('{"body":['), raw, F.lit('],"end":1}'))
    return F.from_json(wrapped, f"STRUCT<body: ARRAY<{schema}>, end: INT>", _STRICT)


def is_single(parsed: Column, raw: Column) -> Column:
    """Whether ``raw``, read by :func:`single_object`, is one object and nothing else."""
    alone = (F.size(parsed["body"]) == 1) & parsed["end"].isNotNull()
    as_value = F.from_json(F.concat(F.lit('{"body":'), raw, F.lit(',"end":1}')), "STRUCT<end: INT>", _STRICT)
    alone = alone & F.when(raw.contains("]"), as_value["end"].isNotNull()).otherwise(F.lit(True))
    return F.coalesce(alone, F.lit(False))


def _typed_check(raw: Column, fields: tuple[str, ...]) -> Column:
    """Precise validity: every key present and holding a string, number or null."""

    def check(body: Column) -> Column:
        ok = body.isNotNull()
        for n in fields:
            ok = ok & body[n].isNotNull() & _is_scalar_or_null(F.schema_of_variant(body[n]))
        return ok

    # The one-element array binds the parsed body to a lambda variable, so the
    # body is parsed once however many fields the check reads.
    return F.forall(F.array(F.from_json(raw, _schema(fields, "VARIANT"), _STRICT)), check)


def parse_sample_body(
    df: DataFrame,
    raw: str = "value",
    fields: tuple[str, ...] = SAMPLE_FIELDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Keep ``keep`` and ``raw``; add ``valid`` and one text column per field.

    ``valid`` is never null: a null, empty, truncated, single-quoted or
    non-object body, a missing or differently cased key, and a boolean,
    object or array value all give ``False``.
    """
    cols = list(keep) + [raw]
    body = F.col(raw)
    parsed = df.select(*cols, single_object(body, _schema(fields, "STRING")).alias("_w")).select(
        *cols, F.get("_w.body", F.lit(0)).alias("_t"), is_single(F.col("_w"), body).alias("_only")
    )
    ambiguous = rewritten = F.lit(False)
    for n in fields:
        ambiguous = ambiguous | _ambiguous(F.col(f"_t.{n}"))
        rewritten = rewritten | F.coalesce(F.col(f"_t.{n}").rlike(_REWRITTEN), F.lit(False))
    valid = F.when(~ambiguous, F.lit(True)).otherwise(F.coalesce(_typed_check(body, fields), F.lit(False)))
    quoted = F.from_json(F.regexp_replace(body, _NEXT_NUMBER, '$1"$2"'), _schema(fields, "STRING"), _STRICT)
    found = parsed.select(*cols, "_t", (F.col("_only") & valid).alias("valid"), F.when(rewritten, quoted).alias("_q"))
    return found.select(*cols, "valid", *[F.coalesce(F.col(f"_q.{n}"), F.col(f"_t.{n}")).alias(n) for n in fields])
