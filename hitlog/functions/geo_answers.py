"""Country codes from the answers of an IP-to-country lookup service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
ERROR = "Error"


def is_one_object(text: Column) -> Column:
    """True for text that is one JSON object and nothing else.

    Spark's JSON readers stop after the first value, so the text is read twice: as the only
    member of an array and as the value of an object.  Whatever follows the object and closes
    one of them breaks the other.  The second reading also refuses what is no JSON, such as
    single quotes.
    """
    members = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}
    inner = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string, broken string", strict)
    starts = text.rlike(r"^[ \t\n\r]*\{")
    return F.coalesce((members == 1) & inner["value"].isNotNull() & inner["broken"].isNull() & starts, F.lit(False))


def country_from_body(body: Column) -> Column:
    """Country code carried by a lookup answer body.

    * a JSON object with a ``country_code`` member: that member's value
      (JSON null gives null);
    * a JSON object without it, such as ``{}`` or an error object: ``Unknown``;
    * no body (timeout), or a body that is not a JSON object (an array, an
      HTML page, broken text): ``Error``.
    """
    keys = F.json_object_keys(body)
    return (
        F.when(body.isNull() | keys.isNull() | ~is_one_object(body), F.lit(ERROR))
        .when(F.array_contains(keys, "country_code"), F.get_json_object(body, "$.country_code"))
        .otherwise(F.lit(UNKNOWN))
    )
