"""Tests for PII detection and redaction. All addresses, numbers and member codes are synthetic."""

import random
import re

from marksdue import runtime
from marksdue.llm.personal_data import BootstrapConfig, find_personal_data, redact
from marksdue.llm.queries import personal_data_spans
from marksdue.runtime import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, sha256, word
from tests.support import read_table_rows, collect_tuples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


def is_ip(text):
    return all(float(octet) <= 255 for octet in text.split("."))


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_access_tokens(text, regex_spans):
    """Return the spans of 40-character hex tokens that do not overlap ``regex_spans``."""
    return [
        ("identifier", *match.span())
        for match in re.finditer(r"(?i)\b[0-9a-f]{40}\b", text or "")
        if not any(
            start < match.end() and match.start() < end for _, start, end in regex_spans
        )
    ]


def listed(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def detect_identifiers(spark, texts, **options):
    rows = collect_tuples(
        find_personal_data(documents(spark, texts), **options), "text", "spans"
    )
    matches = [
        (kind, text[start:end]) for text, spans in rows for kind, start, end in spans
    ]
    return {value for kind, value in matches if kind == "identifier"}


def embed_in_text(phrases):
    return [
        f"{generate_text(i, 9)} {phrase} {generate_text(-i - 1, 9)}"
        for i, phrase in enumerate(phrases)
    ]


def test_regex_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b.c",
        "@",
        ".",
        "-",
        "+",
        " ",
        "(",
        "_",
        "1",
        "0255",
        "256",
        "1.2",
        "\n",
        "😀",
    ]
    parts += [
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "ann@mail.example",
        "192.0.2.1",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(600)] + EDGE_CASE_TEXTS
    texts += [
        "a@b.c_d@e.f",
        "+4111111111111111@x.example",
        "999.1.2.3.4",
        "000000000000",
    ]
    spans_by_doc = dict(
        collect_tuples(find_personal_data(documents(spark, texts)), "doc_id", "spans")
    )
    for doc_id, text in enumerate(texts):
        regex_spans = [
            tuple(span) for span in spans_by_doc[doc_id] if span.kind != "identifier"
        ]
        assert regex_spans == brute_force_spans(text)
        identifier_spans = [
            span for span in spans_by_doc[doc_id] if span.kind == "identifier"
        ]
        for _, start, end in regex_spans:
            assert not any(
                start < span.end and span.start < end for span in identifier_spans
            )


def test_long_runs_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [fragment * 200_000 + " @" for fragment in ("1", "a", "1 ", "a.", "a-")]
    texts += ["x@y" + ".z" * 100_000]
    spans_df = find_personal_data(documents(spark, [*texts, "é a@b.example " * 20_000]))
    counts = sorted(collect_tuples(spans_df.selectExpr("doc_id", "size(spans)")))
    assert counts == list(enumerate([0] * 5 + [1, 20_000]))


def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(spark):
    codes = [f"MB-{i}77{i}" for i in range(8)]
    phrases = [f"Reach me at {word(i)}@mail.example" for i in range(40)]
    phrases += [f"reach me at: {code}" for code in codes]
    phrases += [f"member code {code}" for code in [*codes, "ZZ_90210"]]
    phrases += [f"order number ORD-{i}0001" for i in range(10)]
    texts = embed_in_text(phrases)
    assert detect_identifiers(spark, texts) == {*codes, "ZZ_90210"}
    assert detect_identifiers(
        spark, texts, bootstrap=BootstrapConfig(max_turns=1)
    ) == set(codes)


def test_common_words_and_duplicate_phrases_do_not_create_patterns(spark):
    phrases = [f"the {word(i)}@mail.example" for i in range(20)] + ["the 2024-01-15"]
    phrases += (
        ["the end"] * 300 + ["write to ann@mail.example"] * 30 + ["write to room-101"]
    )
    assert detect_identifiers(spark, embed_in_text(phrases)) == set()


def test_bootstraps_patterns_from_explicit_seeds(spark):
    texts = embed_in_text(f"badge B-{i}0000" for i in range(10))
    seeds_df = create_small_df(
        spark, [(f"B-{i}0000",) for i in range(8)] + [(None,)], "value string"
    )
    assert detect_identifiers(spark, texts, seeds=seeds_df) == {
        f"B-{i}0000" for i in range(10)
    }


def test_counts_context_patterns_in_long_text_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    phrases = [f"reach me at {word(i)}@mail.example" for i in range(9)] + [
        "reach me at MB-1771"
    ]
    assert detect_identifiers(
        spark, [*embed_in_text(phrases), generate_text("long", 200_000)]
    ) == {"MB-1771"}


def test_bootstraps_identifiers_from_seed_field_values(spark):
    keys = [f"k{i}f00ba2" for i in range(9)]
    phrases = [f'SHOP_API_KEY = "{key}"' for key in keys[:8]] + [f"api key {keys[8]}"]
    texts = embed_in_text([*phrases, "betoken: 2024-01-15", "the secret 1999-2004"])
    assert detect_identifiers(spark, texts) == set(keys)
    assert (
        detect_identifiers(spark, texts, bootstrap=BootstrapConfig(seed_fields=()))
        == set()
    )


def test_redaction_masks_overlapping_spans_and_handles_duplicates_and_nulls(spark):
    rows = [(1, "😀 192.0.2.1@mail.example, +1 555 010 0199.", 0, "a")] * 2
    rows += [(2, None, 0, None), (3, "clean", 0, "c"), (None, "a@b.example", 0, "d")]
    docs_df = create_small_df(
        spark, rows, "doc_id bigint, text string, spans int, kind string"
    )
    assert sorted(
        collect_tuples(redact(find_personal_data(docs_df)), "doc_id", "text", "kind")
    ) == [
        (1, "😀 [email], [phone].", "a"),
        (2, None, None),
        (3, "clean", "c"),
    ]


def test_report_span_counts_and_hashes_match_reference(spark, medium):
    report_by_doc = {
        row.doc_id: row for row in personal_data_spans(spark, medium).collect()
    }
    for doc in read_table_rows(medium, "documents"):
        spans = brute_force_spans(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        all_spans = sorted(
            spans + find_access_tokens(doc["text"], spans), key=lambda span: span[1]
        )
        expected = (doc["doc_id"], *counts, sha256(listed(spans)), listed(all_spans))
        assert tuple(report_by_doc[doc["doc_id"]]) == expected
    assert any("identifier" in row.spans for row in report_by_doc.values())
