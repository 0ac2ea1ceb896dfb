"""Decoding landed vendor responses into typed quotes.

A response body is accepted only when it is a JSON object whose key
``Global Quote`` holds an object. Inside it:

* ``05. price``: absent gives 0.0; otherwise a JSON string holding a decimal
  number (``NaN`` and ``Infinity`` allowed in any case) or a bare number;
* ``06. volume``: absent gives 0; otherwise a JSON string of an optional sign
  and digits, or a bare number truncated toward zero;
* ``10. change percent``: absent gives 0.0; otherwise a JSON string whose
  trailing percent signs are removed, leaving a decimal number.

Anything else in those fields (JSON null, empty or other text, a bare-number
change, booleans, objects) rejects the response, as do NULL, non-JSON,
truncated and non-object bodies. Other keys are ignored. The ticker is the
one requested and the quote time is the client's fetch time, both taken from
the envelope, never from the payload.

The body is parsed once into a VARIANT, which keeps each field's JSON type,
so a string ``"12.5"`` volume is told apart from a bare ``12.5``. Of repeated
keys the last counts; Spark rejects them by default, so decoding turns on the
session's ``spark.sql.variant.allowDuplicateKeys``. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.numbers import decimal_text_to_double, integer_text_to_long

QUOTE_KEY = "Global Quote"
PRICE_KEY = "05. price"
VOLUME_KEY = "06. volume"
CHANGE_KEY = "10. change percent"

# Decode outcomes, in the order they are tested.
NOT_JSON = "not_json"
NO_QUOTE = "no_quote"
BAD_QUOTE = "bad_quote"
ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, NOT_JSON, NO_QUOTE, BAD_QUOTE)


END_MARKER = "~end~"


def _path(key: str) -> str:
    return "$['" + key + "']"


def _kind(value: Column) -> Column:
    """The JSON type of a variant value: OBJECT, STRING, DECIMAL, DOUBLE, ..."""
    return F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)


_NUMBER_KINDS = ("DECIMAL", "DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT")
_INTEGER_KINDS = ("DECIMAL", "BIGINT", "INT", "SMALLINT", "TINYINT")


def with_outcome(responses: DataFrame) -> DataFrame:
    """Every landed row with its decode outcome and decoded fields.

    The work is split into successive projections (parse once, then look
    up the three fields, then type them, then decide), so each body is
    parsed once per row even though the outcome depends on every field.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = responses.select(
        "response_id",
        "run_id",
        "symbol",
        F.col("fetched_at").alias("timestamp"),
        # Inside an array with a marker after it, a body followed by other text does not parse or moves the marker.
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{END_MARKER}"]'))).alias("__all"),
    ).select(
        "response_id", "run_id", "symbol", "timestamp",
        F.variant_get("__all", "$[0]", "variant").alias("__json"),
        F.coalesce(
            (F.schema_of_variant(F.variant_get("__all", "$[0]", "variant")).startswith("OBJECT"))
            & (F.try_variant_get("__all", "$[1]", "string") == END_MARKER)
            & F.variant_get("__all", "$[2]", "variant").isNull(),
            F.lit(False),
        ).alias("__object"),
    )
    looked_up = parsed.select(
        "*",
        F.variant_get("__json", _path(QUOTE_KEY), "variant").alias("__quote"),
    ).select(
        "*",
        *[F.variant_get("__quote", _path(key), "variant").alias(name)
          for name, key in (("__p", PRICE_KEY), ("__v", VOLUME_KEY), ("__c", CHANGE_KEY))],
    )
    typed = looked_up.select(
        "*",
        (_kind(F.col("__quote")) == "OBJECT").alias("__quote_object"),
        *[_kind(F.col(name)).alias(name + "_kind") for name in ("__p", "__v", "__c")],
        *[F.variant_get(name, "$", "string").alias(name + "_text") for name in ("__p", "__v", "__c")],
    )
    price_kind, volume_kind, change_kind = F.col("__p_kind"), F.col("__v_kind"), F.col("__c_kind")
    price = (
        F.when(F.col("__p").isNull(), F.lit(0.0))
        .when(price_kind == "STRING", decimal_text_to_double(F.col("__p_text")))
        .when(price_kind.isin(*_NUMBER_KINDS), F.col("__p_text").try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
    volume = (
        F.when(F.col("__v").isNull(), F.lit(0).cast("long"))
        .when(volume_kind == "STRING", integer_text_to_long(F.col("__v_text")))
        .when(volume_kind.isin(*_INTEGER_KINDS), F.regexp_extract("__v_text", r"^-?[0-9]+", 0).try_cast("long"))
        .when(volume_kind.isin("DOUBLE", "FLOAT"), F.col("__v_text").try_cast("double").try_cast("long"))
        .otherwise(F.lit(None).cast("long"))
    )
    change_text = F.regexp_replace(F.col("__c_text"), r"%+\z", "")
    change = (
        F.when(F.col("__c").isNull(), F.lit(0.0))
        .when(change_kind == "STRING", decimal_text_to_double(change_text))
        .otherwise(F.lit(None).cast("double"))
    )
    valued = typed.select(
        "response_id", "run_id", "symbol", "timestamp", "__json", "__object", "__quote", "__quote_object",
        price.alias("price"), volume.alias("volume"), change.alias("change_percent"),
    )
    usable = F.col("price").isNotNull() & F.col("volume").isNotNull() & F.col("change_percent").isNotNull()
    outcome = (
        F.when(F.col("__json").isNull() | ~F.col("__object"), F.lit(NOT_JSON))
        .when(F.col("__quote").isNull(), F.lit(NO_QUOTE))
        .when(~F.col("__quote_object") | ~usable, F.lit(BAD_QUOTE))
        .otherwise(F.lit(ACCEPTED))
    )
    decided = valued.select(
        "response_id", "run_id", "symbol", "timestamp", outcome.alias("outcome"), "price", "volume", "change_percent"
    )
    return evaluated_once(decided)


def evaluated_once(df: DataFrame) -> DataFrame:
    """``df`` behind a generator, so later filters stay above it.

    Catalyst pushes a filter below projections by substituting their
    expressions into the filter; a filter on the outcome would then parse
    every body again (several times, once per CASE branch). Filters are not
    pushed into a generator's output, so wrapping the rows in a one-element
    ``inline`` keeps the parse and the field reads at one evaluation per row.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Accepted responses as typed quotes, one row per landed row.

    Redelivered copies are rows too and stay; rejected responses are
    dropped without failing the batch (``response_outcomes`` counts them).
    """
    return with_outcome(responses).where(F.col("outcome") == ACCEPTED).select(
        *schemas.DECODED_COLUMNS
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Distinct responses per decode outcome: ``outcome``, ``responses``.

    Copies share a response id and are identical, so each id counts once.
    Grouping on ``(outcome, response_id)`` first is a partial aggregation:
    heavily redelivered ids collapse before any shuffle.
    """
    return (
        with_outcome(responses)
        .groupBy("outcome")
        .agg(F.count_distinct("response_id").alias("responses"))
    )
