"""Column expressions over JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_text(text: Column) -> Column:
    """``text`` as a variant, or null unless the whole text is one JSON value.

    The parser stops after the first value. Anything that follows breaks the
    text once it is wrapped in an object, or adds an element inside an array.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = in_array.isNotNull() & in_object.isNotNull() & F.variant_get(in_array, "$[1]", "variant").isNull()
    return F.when(alone, F.try_parse_json(text))
