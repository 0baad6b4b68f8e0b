"""Reading texts that must hold exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_object(text: Column) -> Column:
    """The text as a variant if it is one JSON object and nothing else, or null.

    The parser stops after the first complete value, so text behind it would
    pass. Inside brackets such text breaks the array, unless it closes the
    array itself; the few texts that might are also tried inside braces.
    """
    listed = F.variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant")
    inside = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    return F.when(text.rlike(r"^[ \t\n\r]*\{") & (~text.rlike(r"\}[ \t\n\r]*[\],]") | inside), listed)
