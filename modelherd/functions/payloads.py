"""Parsing of JSON scoring requests of the form {"dataframe_records": [{...}, ...]}.

Payloads are parsed once into Spark's VARIANT type, which keeps each JSON value's
type, so a number can be told from a numeric-looking string without any Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelherd.functions.columns import col_of
from modelherd.sources.tables import FEATURES

BAD_JSON = "bad_json"
BAD_RECORD = "bad_record"
NO_MODEL = "no_model"

# VARIANT type names of JSON numbers (integers, decimals and doubles).
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def request_records(payload: str | Column) -> Column:
    """The payload's dataframe_records as array<variant>, or null unless it is an array of objects.

    The parser stops at the end of the first JSON value. The payload is therefore read as the
    first element of an array that its digest ends: text after the payload's object moves the
    digest from second place or breaks the array.
    """
    text = col_of(payload)
    doc = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    alone = F.try_variant_get(doc, "$[1]", "string") == F.md5(text)
    recs = F.when(alone, F.try_variant_get(doc, "$[0].dataframe_records", "array<variant>"))
    all_objects = F.forall(recs, lambda r: F.coalesce(F.schema_of_variant(r).startswith("OBJECT"), F.lit(False)))
    return F.when(all_objects, recs)


def _is_number(record: Column, name: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(record, f"$.{name}", "variant"))
    return F.coalesce(kind.rlike(_NUMERIC_VARIANT), F.lit(False))


def records_complete(records: Column, features: Sequence[str] = FEATURES) -> Column:
    """True when every record holds each feature as a JSON number (integers pass)."""
    def ok(r: Column) -> Column:
        cond = F.lit(True)
        for f in features:
            cond = cond & _is_number(r, f)
        return cond
    return F.forall(records, ok)


def record_values(records: Column, features: Sequence[str] = FEATURES) -> Column:
    """array<struct<feature...: double>> of the records, in record order."""
    return F.transform(records, lambda r: F.struct(*[F.variant_get(r, f"$.{f}", "double").alias(f) for f in features]))


def payload_error(records: Column, features: Sequence[str] = FEATURES) -> Column:
    """'bad_json' when the payload is not an object with an array of objects, 'bad_record' when a
    record lacks a feature as a JSON number, else null."""
    return (F.when(records.isNull(), F.lit(BAD_JSON))
            .when(~records_complete(records, features), F.lit(BAD_RECORD)))
