import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marksdue.llm.arrays import slice_by_size
from marksdue.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    LOWERCASE_ALNUM_TOKENIZER,
    LOWERCASE_WHITESPACE_SPLIT_TABLE,
    Words,
)
from tests.llm.support import fold, words_of

TEXT_LISTS = st.lists(
    st.none() | st.text("aAbZ9_. \t\n\x0b\x00\x1c\xa0É😀"), min_size=1, max_size=6
)


def split(texts, tokenizer):
    words = Words.split(pa.array(texts, pa.string()), tokenizer)
    tokens = [
        word.decode() for word in words.vocabulary.take(words.symbols).to_pylist()
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXT_LISTS)
@settings(deadline=None)
def test_tokenizers_match_reference_regexes(texts):
    assert split(texts, WHITESPACE_SPLIT_TABLE) == [words_of(text) for text in texts]
    assert split(texts, LOWERCASE_WHITESPACE_SPLIT_TABLE) == [
        words_of(fold(text)) for text in texts
    ]
    alnum_tokens = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text)) for text in texts
    ]
    assert split(texts, LOWERCASE_ALNUM_TOKENIZER) == alnum_tokens


@given(TEXT_LISTS, st.integers(1, 4))
@settings(deadline=None)
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes = Words.split(
        pa.array(texts, pa.string()), WHITESPACE_SPLIT_TABLE
    ).window_hashes(width)
    word_lists = map(words_of, texts)
    windows = [
        tuple(words[i : i + width]) for words in word_lists for i in range(len(words))
    ]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    batches = slice_by_size(np.array([3, 3, 3, 20, 1]), 7)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
