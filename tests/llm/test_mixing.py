from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marksdue.llm.mixing import compute_capped_targets, plan_mix
from marksdue.llm.queries import plan_standard_mix
from marksdue.runtime import create_small_df
from tests.llm.support import generate_text
from tests.support import collect_tuples

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web", "web", "books", "code", None]
ROWS = [(i, generate_text(i, i % 90), SOURCES[i % 5]) for i in range(400)]
WEIGHTS = {"web": 1, "books": 3, "code": 20, None: 2}


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        create_small_df(spark, ROWS, SCHEMA), WEIGHTS, 1.0, 2, block_words=32
    )


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(mix.schedule.collect())


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 9)), min_size=1),
    st.integers(0, 400),
)
def test_capped_targets_match_iterative_redistribution(sources, total):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources))
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining, total_weight = total - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        targets = {
            source: Fraction(remaining * weights[source], total_weight)
            for source in uncapped
        }
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not over_cap:
            break
        capped |= over_cap
    assert (
        compute_capped_targets(sizes, weights, Fraction(total), 2) == targets | capped
    )


def test_sources_meet_targets_within_two_epochs_per_document(mix):
    usage = mix.usage().collect()
    assert len(usage) == len(ROWS) and all(row.taken <= 2 * row.size for row in usage)
    for source, size, target in mix.sources.collect():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )
        assert (target == 2 * size) == (source == "code")


def test_slots_follow_van_der_corput_sequence_over_cumulative_targets(pieces):
    slot_sources = dict((segment.slot, segment.source) for segment in pieces)
    sorted_sources = sorted(
        slot_sources.values(), key=lambda source: (source is None, source)
    )
    num_bits = (len(slot_sources) - 1).bit_length()
    points = [int(f"{i:0{num_bits}b}"[::-1], 2) for i in range(2**num_bits)]
    assert slot_sources == dict(
        enumerate(
            sorted_sources[point] for point in points if point < len(slot_sources)
        )
    )
    counts = Counter()
    totals = Counter(sorted_sources)
    for slot, source in slot_sources.items():
        counts[source] += 1
        assert all(
            abs(counts[s] - totals[s] * (slot + 1) / len(slot_sources)) < 4
            for s in totals
        )


def test_blocks_are_full_and_sources_are_read_sequentially(pieces):
    slot_sizes = Counter()
    read_offsets = Counter()
    epochs = Counter()
    last_slots = Counter()
    for segment in pieces:
        assert segment.offset == slot_sizes[segment.slot]
        assert segment.first_word == read_offsets[segment.doc_id, segment.epoch]
        assert segment.epoch >= epochs[segment.source]
        slot_sizes[segment.slot] += segment.n_words
        read_offsets[segment.doc_id, segment.epoch] += segment.n_words
        epochs[segment.source], last_slots[segment.source] = segment.epoch, segment.slot
    assert all(
        size == 32
        for slot, size in slot_sizes.items()
        if slot not in last_slots.values()
    )


def test_schedule_is_independent_of_row_order_and_partitioning(spark, pieces):
    docs_df = create_small_df(spark, ROWS[::-1], SCHEMA).repartition(3)
    assert (
        sorted(plan_mix(docs_df, WEIGHTS, 1.0, 2, block_words=32).schedule.collect())
        == pieces
    )


def test_document_upsampling_preserves_columns_and_handles_duplicates_and_nulls(spark):
    long_text = generate_text(0, 50_000)
    rows = [(1, long_text, "a", 7), (1, long_text, "a", 7), (2, long_text, None, 8)]
    rows += [(3, None, "b", 9), (None, long_text, "c", 0)]
    docs_df = create_small_df(spark, rows, f"{SCHEMA}, times int")
    mix = plan_standard_mix(docs_df)
    assert sorted(collect_tuples(mix.usage(), "doc_id", "target", "taken")) == [
        (1, 100_000, 100_000),
        (2, 50_000, 50_000),
        (3, 0, 0),
    ]
    assert sorted(collect_tuples(mix.whole_documents(docs_df))) == rows[:3]
