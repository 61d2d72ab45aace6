"""Regex-based detection of personally identifiable information (PII) with built-in Spark functions.

The patterns use possessive quantifiers and never restart inside a run that has already failed to
match. They therefore run in linear time and cannot overflow the stack, regardless of text length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# Regex for each PII kind. Spans with the same start offset are listed in this order.
PII_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Potential PII: groups of digits, or any token containing a digit or an @.
CANDIDATE_KIND = "candidate"
_TOKEN_CHAR = r"[A-Za-z0-9_@%+]"
_CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR})(?<!{_TOKEN_CHAR}[.-])(?:[+(]?[0-9]++(?:[\x20().-]{{1,2}}[0-9]++)++(?!{_TOKEN_CHAR})"
    rf"|(?=(?:[.-]?[A-Za-z_%+]++)*+[.-]?[0-9@]){_TOKEN_CHAR}++(?:[.-]{_TOKEN_CHAR}++)*+)"
)
MIN_CANDIDATE_LENGTH = 6
CONTEXT_CHARACTERS = 48

_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def find_mentions(docs: DataFrame) -> DataFrame:
    """Find valid ``PII_PATTERNS`` matches and candidates, with ``before`` and ``after`` context.

    Returns ``doc_id``, ``kind``, ``value``, and ``start`` and ``end`` offsets in code points.
    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped, and its text is not rescanned.
    """
    patterns = PII_PATTERNS | {CANDIDATE_KIND: _CANDIDATE_PATTERN}
    scans = F.array(
        *(_scan_pattern(kind, pattern) for kind, pattern in patterns.items())
    )
    # Prefilter the documents, since every pattern requires a digit or an @.
    scanned_df = docs.filter(F.col("text").rlike("[0-9@]")).select(
        "doc_id", F.inline(scans)
    )
    matches_df = scanned_df.select(
        "*", F.posexplode("values").alias("at", "value")
    ).selectExpr(
        "doc_id",
        "kind",
        "at",
        "value",
        "length(gaps[at]) + length(value) AS advance",
        f"right(gaps[at], {CONTEXT_CHARACTERS}) AS before",
        f"left(gaps[at + 1], {CONTEXT_CHARACTERS}) AS after",
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("doc_id", "kind").orderBy("at")
    )
    spans_df = matches_df.withColumn("end", end_offset).withColumn(
        "start", F.expr("`end` - length(value)")
    )
    return spans_df.filter(_is_valid(F.col("kind"), F.col("value"))).drop(
        "at", "advance"
    )


def _scan_pattern(kind: str, pattern: str) -> Column:
    """Extract a pattern's matches and the gaps between them. Summing their lengths gives offsets."""
    values = F.regexp_extract_all("text", F.lit(pattern), 0)
    gaps = F.split("text", pattern)
    return F.struct(
        F.lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == CANDIDATE_KIND, F.length(value) >= MIN_CANDIDATE_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, idx: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(idx % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
