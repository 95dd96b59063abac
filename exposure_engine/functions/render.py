"""Text rendering of numbers.

Reports carry compared values as text. Doubles are written the way Python and
most SQL engines print them: the shortest round-trip digits, plain notation
for magnitudes in [1e-4, 1e16) and ``1.5e-05`` style otherwise. Above 1e16 the
JVM may print one digit more than the shortest form.
Spark's own cast prints ``3.8107320123E7``; this rewrites that text with
string functions only, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REST = 400  # longer than any rendered double


def double_text(c: Column) -> Column:
    raw = c.cast("double").cast("string")
    sign = F.when(raw.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(raw, "^-", "")
    exponent = F.substring_index(body, "E", -1).cast("int")
    digits = F.regexp_replace(F.substring_index(body, "E", 1), r"\.", "")
    # mantissa digits without trailing zeros, at least one digit
    stripped = F.regexp_replace(digits, "0+$", "")
    d = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    n = F.length(d)
    whole = exponent + 1
    plain_pos = F.concat(
        F.when(n > whole, F.substring(d, F.lit(1), whole)).otherwise(F.rpad(d, whole, "0")),
        F.lit("."),
        F.when(n > whole, F.substring(d, whole + 1, F.lit(_REST))).otherwise(F.lit("0")),
    )
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), d)
    sci_mantissa = F.when(
        n > 1, F.concat(F.substring(d, F.lit(1), F.lit(1)), F.lit("."), F.substring(d, F.lit(2), F.lit(_REST)))
    ).otherwise(d)
    sci = F.concat(
        sci_mantissa, F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exponent) < 10, F.concat(F.lit("0"), F.abs(exponent).cast("string")))
        .otherwise(F.abs(exponent).cast("string")),
    )
    converted = F.when((exponent >= -4) & (exponent < 16), F.when(exponent >= 0, plain_pos).otherwise(plain_neg)) \
        .otherwise(sci)
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(raw == "NaN", F.lit("nan"))
        .when(raw == "Infinity", F.lit("inf"))
        .when(raw == "-Infinity", F.lit("-inf"))
        .when(raw.contains("E"), F.concat(sign, converted))
        .otherwise(raw)
    )
