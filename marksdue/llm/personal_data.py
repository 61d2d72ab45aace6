"""PII detection with format rules and bootstrapped context patterns, using built-in functions.

The seeds are the identifiers validated by ``identifiers``, plus values assigned to a sensitive
field, as in ``password: _``. The words next to each candidate yield context patterns such as
``reach me at _``, and patterns and candidates form a bipartite graph. Confidence is propagated
through the graph iteratively (Agichtein and Gravano, 2000): a pattern is scored by the candidates
it matches, and a candidate by the patterns that match it. Trusted patterns thus find identifiers
in formats that no rule covers, and those identifiers in turn support new patterns.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksdue.llm.documents import deduplicate_by_doc_id
from marksdue.llm.identifiers import CANDIDATE_KIND, PII_PATTERNS, find_mentions
from marksdue.operators.joins import join_lookup
from marksdue.runtime import broadcast_if_small, materialize

LEARNED_KIND = "identifier"
PII_KINDS = (*PII_PATTERNS, LEARNED_KIND)
PATTERN_WORDS = (1, 2, 3)
# Names of fields that hold a personal identifier or a credential.
SEED_FIELDS = ("api key", "iban", "passport", "password", "secret", "ssn", "token")

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_PATTERN_KEY = ["side", "cue"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Seed fields and thresholds for pattern bootstrapping.

    A candidate assigned to one of the ``seed_fields`` with a colon or an equals sign is a seed.

    To be trusted, a pattern must match at least ``min_support`` distinct candidates and reach
    ``min_confidence``. The fraction of its corpus occurrences that are next to a candidate must
    also reach ``min_specificity``, which filters out stop words like "the". Propagation runs for at
    most ``max_turns`` iterations, because each one drifts further from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.2
    max_turns: int = 3
    seed_fields: tuple[str, ...] = SEED_FIELDS


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column of PII matches (``kind``, ``start``, ``end``), offset in code points.

    Spans are sorted by start, then in ``PII_KINDS`` order. All rule-based spans are kept and may
    overlap. A learned identifier is marked wherever it occurs, unless it overlaps a rule-based
    span. ``seeds`` may supply additional known identifiers in a ``value`` column. A null or empty
    text has no spans. Null and duplicate ids are handled as in ``deduplicate_by_doc_id``, and
    duplicate texts do not increase a pattern's support. An existing ``spans`` column is replaced.
    """
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select("doc_id", "text")
    mentions = materialize(find_mentions(texts))
    rule_matches = mentions.filter(F.col("kind") != CANDIDATE_KIND)
    candidates = mentions.filter(F.col("kind") == CANDIDATE_KIND)
    seed_values = rule_matches.union(
        candidates.filter(_is_assigned_to_field(bootstrap.seed_fields))
    ).select("value")
    seed_values = (
        seed_values if seeds is None else seed_values.union(seeds.select("value"))
    )
    trusted_values = discover_identifiers(
        _build_pattern_graph(candidates, texts, bootstrap),
        seed_values.dropna().distinct(),
        bootstrap,
    )
    learned_matches = join_lookup(
        candidates, trusted_values.select("value"), ["value"], "left_semi"
    )
    spans = _collect_spans(
        rule_matches.unionByName(
            learned_matches.withColumn("kind", F.lit(LEARNED_KIND))
        )
    )
    annotated_docs = docs.drop("spans").join(spans, "doc_id", "left")
    return annotated_docs.withColumn(
        "spans", F.ifnull("spans", F.array().cast(_SPANS_SCHEMA))
    )


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` from ``find_personal_data`` in ``text`` with tags like ``[email]``.

    Overlapping spans are merged into a single tag.
    """

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring("text", acc["at"] + 1, span["start"] - acc["at"])
        masked = F.concat(
            acc["done"], preceding_text, F.lit("["), span["kind"], F.lit("]")
        )
        redacted = F.when(span["start"] >= acc["at"], masked).otherwise(acc["done"])
        return F.struct(
            redacted.alias("done"), F.greatest(acc["at"], span["end"]).alias("at")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr("text", acc["at"] + 1))

    initial = F.struct(F.lit(""), F.lit(0)).cast("struct<done: string, at: bigint>")
    return annotated_docs.withColumn(
        "text", F.aggregate("spans", initial, mask_span, append_remainder)
    )


def discover_identifiers(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the seeds and the values discovered via the pattern graph, with their ``confidence``.

    A pattern's confidence is the mean confidence of its values, smoothed with one extra value of
    zero. A value's confidence is the probability that at least one of its trusted patterns is
    correct (noisy-OR).
    """
    seeds = materialize(seeds.withColumn("confidence", F.lit(1.0)))
    trusted_values, count = seeds, seeds.count()
    for _ in range(bootstrap.max_turns):
        edges_by_pattern = join_lookup(graph, trusted_values, ["value"]).groupBy(
            *_PATTERN_KEY
        )
        patterns = edges_by_pattern.agg(
            F.expr("round(sum(confidence) / (count(*) + 1), 9) AS confidence")
        )
        patterns = patterns.filter(F.col("confidence") >= bootstrap.min_confidence)
        matched_values = join_lookup(graph, patterns, _PATTERN_KEY, "inner").groupBy(
            "value"
        )
        matched_values = matched_values.agg(
            F.expr("1 - exp(sum(log1p(-confidence))) AS confidence")
        )
        merged_values = (
            seeds.union(matched_values)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        trusted_values = materialize(merged_values)
        previous_count = count
        count = trusted_values.count()
        if count == previous_count:
            break
    return trusted_values


def _is_assigned_to_field(fields: tuple[str, ...]) -> Column:
    """Check whether the ``before`` context ends in a field assignment, such as ``API_KEY = "``."""
    field_regex = "|".join(
        "[ _-]?".join(map(re.escape, field.split())) for field in fields
    )
    assignment_regex = rf"""(?i)(?<!\p{{L}})(?:{field_regex})["']?\s*[:=]\s*["']?\z"""
    return F.col("before").rlike(assignment_regex) if fields else F.lit(False)


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}++"), 0)


def _build_pattern_graph(
    candidates: DataFrame, texts: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return distinct pattern-``value`` edges for patterns with enough support and specificity."""
    contexts = candidates.withColumns(
        {side: _words(side) for side in ("before", "after")}
    )
    patterns = [
        F.when(
            F.size(side) >= length,
            F.struct(
                F.lit(side).alias("side"),
                F.array_join(F.slice(side, start, length), " ").alias("cue"),
            ),
        )
        for length in PATTERN_WORDS
        for side, start in (("before", -length), ("after", 1))
    ]
    edges = contexts.select("value", F.inline(F.array_compact(F.array(*patterns))))
    edges = materialize(
        edges.groupBy(*_PATTERN_KEY, "value").agg(F.count("*").alias("mentions"))
    )
    supported_patterns = edges.groupBy(*_PATTERN_KEY).agg(
        F.count("*").alias("support"), F.sum("mentions").alias("mentions")
    )
    supported_patterns = materialize(
        supported_patterns.filter(F.col("support") >= bootstrap.min_support)
    )
    pattern_stats = supported_patterns.join(
        _count_cue_occurrences(supported_patterns.select("cue").distinct(), texts),
        "cue",
    )
    specific_patterns = pattern_stats.filter(
        F.col("mentions") >= bootstrap.min_specificity * F.col("occurrences")
    )
    filtered_edges = join_lookup(
        edges, specific_patterns.select(*_PATTERN_KEY), _PATTERN_KEY, "left_semi"
    )
    return materialize(filtered_edges.drop("mentions"))


def _count_cue_occurrences(cues: DataFrame, texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``cue`` in all texts, whether or not next to a candidate."""
    cue_prefixes = cues.selectExpr(
        "split_part(cue, ' ', 1) AS word", "size(split(cue, ' ')) AS length"
    )
    words = texts.select(_words("text").alias("words"))
    words = words.select("words", F.posexplode_outer("words").alias("at", "word"))
    # The join shuffles if there are too many cues to broadcast, so rows must not hold a full text.
    words = words.selectExpr(
        "word", f"slice(words, at + 1, {max(PATTERN_WORDS)}) AS onward"
    )
    ngrams = words.join(broadcast_if_small(cue_prefixes.distinct()), "word")
    ngrams = ngrams.filter("length <= size(onward)")
    ngrams = ngrams.selectExpr("array_join(slice(onward, 1, length), ' ') AS cue")
    cue_matches = ngrams.join(broadcast_if_small(cues), "cue", "left_semi")
    return cue_matches.groupBy("cue").agg(F.count("*").alias("occurrences"))


def _collect_spans(mentions: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per document, dropping learned ones that overlap a rule match."""
    is_rule_match = F.col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy("doc_id")
    previous_end = F.max(F.when(is_rule_match, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(is_rule_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_rule_match = F.ifnull(
        (previous_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    filtered_mentions = mentions.withColumn(
        "kept", is_rule_match | ~overlaps_rule_match
    ).filter("kept")
    kind_rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
    span = F.struct("kind", "start", "end").alias("span")
    entries = F.collect_list(F.struct("start", kind_rank, span))
    return filtered_mentions.groupBy("doc_id").agg(
        F.sort_array(entries)["span"].alias("spans")
    )
