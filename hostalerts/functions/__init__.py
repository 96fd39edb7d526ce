"""Column builders.  All are built-in Spark expressions: they run in the JVM,
inside whole-stage code generation, with no Python on the executors."""

from hostalerts.functions.samples import parse_sample_body
from hostalerts.functions.values import (
    breach,
    effective_limit,
    is_night,
    safe_int,
    value_delta,
)
from hostalerts.functions.render import alert_json
from hostalerts.functions.text import split_words

__all__ = [
    "alert_json",
    "breach",
    "effective_limit",
    "is_night",
    "safe_int",
    "parse_sample_body",
    "split_words",
    "value_delta",
]
