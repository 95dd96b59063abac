"""Short text forms of fields in JSON columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONGEST = 30


def json_document(text: Column) -> Column:
    """The text as a VARIANT, or NULL if it is not one complete JSON value."""
    # In a list of its own, text after the value shows as an error or a second item.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def json_field(document: Column, field: str, longest: int = LONGEST) -> Column:
    """A top-level field for a report: text cut after ``longest`` characters, the number of items of a list, whole numbers in plain digits.

    NULL if the document is no object or the field is absent or null.
    """
    if "'" in field or "\\" in field:
        raise ValueError(f"field names hold no quotes or backslashes: {field}")
    value = F.try_variant_get(document, f"$['{field}']", "variant")
    kind = F.schema_of_variant(value)
    text, number = F.try_variant_get(value, "$", "string"), F.try_variant_get(value, "$", "double")
    cut = F.when(F.char_length(text) > longest, F.concat(F.left(text, F.lit(longest)), F.lit("..."))).otherwise(text)
    return (
        F.when(kind.startswith("ARRAY"), F.size(F.try_variant_get(value, "$", "array<variant>")).cast("string"))
        .when((kind == "DOUBLE") & (number == F.floor(number)), F.format_string("%.0f", number))
        .when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE"), text)
        .otherwise(cut)
    )
