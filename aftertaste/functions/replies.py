"""Parse annotator and judge responses. These expressions never raise, even on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftertaste.functions.arrays import let
from aftertaste.functions.text import SPACE_CHARS

MIN_ERROR_STATUS = 400
THROTTLED_STATUS = 429
RATING_SCALE = (-1, 0, 1)

# At most nine digits, so a match always fits in a 32-bit integer.
INTEGER = "[+-]?[0-9]{1,9}"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_successful(status: Column) -> Column:
    """Return false for an HTTP error or a timeout (null status), and true otherwise."""
    return F.coalesce(status < MIN_ERROR_STATUS, F.lit(False))


def extract_reply(status: Column, body: Column) -> Column:
    """Extract the string at choices[0].message.content from a successful, valid JSON response; otherwise null.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the body is wrapped in an
    array and followed by its own hash. The hash parses as the second element only if the body is exactly one
    well-formed value.
    """
    body_hash = F.xxhash64(body)
    envelope = F.concat(
        F.lit("["),
        body,
        F.lit(',{"end_of_body":'),
        body_hash.cast("string"),
        F.lit("}]"),
    )

    def parse_first_choice(choice_type: str) -> Column:
        schema = f"array<struct<choices: array<{choice_type}>, end_of_body: bigint>>"
        return let(
            F.from_json(envelope, schema, _STRICT_JSON),
            lambda parsed: F.when(
                F.get(parsed, 1)["end_of_body"] == body_hash,
                F.get(F.get(parsed, 0)["choices"], 0),
            ),
        )

    # Try both: a struct schema rejects heterogeneous choices and a variant rejects duplicate keys, yet both are valid JSON.
    content = F.coalesce(
        parse_first_choice("struct<message: struct<content: variant>>")["message"][
            "content"
        ],
        F.try_variant_get(
            parse_first_choice("variant"), "$.message.content", "variant"
        ),
    )
    text = let(
        content,
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ),
    )
    return F.when(is_successful(status), text)


def parse_rating(reply: Column, strict: bool = False) -> Column:
    """Parse the reply's first token as an integer, or return null. With `strict`, accept only -1, 0 and 1."""
    token = F.regexp_extract(
        reply, rf"\A[{SPACE_CHARS}]*+({INTEGER})(?![^{SPACE_CHARS}])", 1
    )
    rating = F.nullif(token, F.lit("")).cast("int")
    return F.when(rating.isin(*RATING_SCALE), rating) if strict else rating


def parse_verdict(reply: Column, strict: bool = False) -> Column:
    """Return 1 if the reply contains '1', else 0; null if missing. With `strict`, the first token must be 0 or 1."""
    if strict:
        number = parse_rating(reply)
        return F.when(number.isin(0, 1), number)
    return reply.contains("1").cast("int")
