"""Compares every name with every other name, in tiles of bounded size.

Where a fixed share of all pairs is of interest, as with names that have a word in common, a join
would shuffle and store that share. Here Spark shuffles only the names, and each task reduces the
pairs of its tile as it meets them.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.functions.text import sorted_words, trigrams, words
from marksdue.operators.columns import union_by_name

NAMES_PER_TILE = 4_000
OTHERS_PER_TILE = 100_000


def map_tile_pairs(
    names: DataFrame, others: DataFrame, work: Callable, schema: str
) -> DataFrame:
    """The Arrow batches that ``work(names, others)`` yields for tiles that hold each pair once.

    The sides have the non-blank texts ``name`` and ``other``, and are read twice. ``work`` gets
    them as Arrow tables with that ``text``, its ``words``, ``sorted_words`` and ``trigrams``.
    """
    cores = names.sparkSession.sparkContext.defaultParallelism
    across = max(1, math.ceil(others.count() / OTHERS_PER_TILE))
    down = math.ceil(max(names.count() / NAMES_PER_TILE, cores / across))

    def dealt(
        side: DataFrame, text: str, blocks: int, copies: int, tile: str
    ) -> DataFrame:
        return (
            side.withColumnRenamed(text, "text")
            .withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
            .withColumns(
                {"tile": F.expr(tile).cast("int"), "is_name": F.lit(text == "name")}
            )
            .drop("block", "copy")
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [
            (b.filter(b["is_name"]), b.filter(pc.invert(b["is_name"]))) for b in batches
        ]
        sides = [pa.Table.from_batches(side) for side in zip(*parts)]
        if sides and all(map(len, sides)):
            yield from work(*sides)

    both = union_by_name(
        dealt(names, "name", down, across, f"block * {across} + copy"),
        dealt(others, "other", across, down, f"copy * {across} + block"),
    )
    forms = {form.__name__: form("text") for form in (words, sorted_words, trigrams)}
    tiles = both.repartitionById(down * across, F.col("tile"))
    return tiles.withColumns(forms).mapInArrow(compare, schema)


class InvertedIndex:
    """Which rows of a column of lists hold each text."""

    def __init__(self, lists: pa.ChunkedArray):
        items = pc.list_flatten(lists)
        keys = pc.unique(items).sort()
        codes = pc.index_in(items, keys).to_numpy().astype(np.int64)
        held = np.sort(codes * len(lists) + pc.list_parent_indices(lists).to_numpy())
        codes, self._rows = np.divmod(held[np.diff(held, prepend=-1) > 0], len(lists))
        self._starts = np.searchsorted(codes, np.arange(len(keys) + 1))
        self._keys = keys.to_pylist()
        self.sizes = np.bincount(self._rows, minlength=len(lists)).astype(np.int32)

    def count(self, texts: Collection[str], as_start: bool = False) -> np.ndarray:
        """How many of the texts each row holds, whole or else ``as_start`` of one of its own."""
        counts = np.zeros(len(self.sizes), np.min_scalar_type(len(texts)))
        for text in texts:
            cut = (lambda key, size=len(text): key[:size]) if as_start else None
            first = bisect_left(self._keys, text)
            last = bisect_right(self._keys, text, key=cut)
            counts[self._rows[self._starts[first] : self._starts[last]]] += 1
        return counts


class EditDistanceBatch:
    """Texts, which come longest first, laid out for measuring many edit distances at once."""

    def __init__(self, texts: pa.ChunkedArray):
        self.lengths = pc.utf8_length(texts).to_numpy()
        points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        alphabet = np.unique(points)
        letters = np.searchsorted(alphabet, points).astype(
            np.min_scalar_type(len(alphabet))
        )
        starts = np.cumsum(self.lengths) - self.lengths
        self._codes = {chr(point): code for code, point in enumerate(alphabet)}
        self._reaching = np.searchsorted(-self.lengths, -np.arange(self.lengths[0]))
        self._columns = [
            letters[starts[:rows] + at] for at, rows in enumerate(self._reaching)
        ]

    def edits(self, text: str, rows: np.ndarray) -> np.ndarray:
        """The Levenshtein distances from ``text`` to ascending ``rows``, after Myers (1999).

        A bit per letter of ``text`` tells where a column of the distance table rises or falls.
        """
        mask = (1 << len(text)) - 1
        kind = np.min_scalar_type(mask)
        places = np.zeros(len(self._codes), kind)
        for at, letter in enumerate(text):
            if letter in self._codes:
                places[self._codes[letter]] |= 1 << at
        rises = np.full(len(rows), mask, kind)
        falls = np.zeros(len(rows), kind)
        for column, left in zip(
            self._columns, np.searchsorted(rows, self._reaching).tolist()
        ):
            if not left:
                break
            up, down = rises[:left], falls[:left]
            letters = column if left == len(column) else column.take(rows[:left])
            equal = places.take(letters) | down
            level = (((equal & up) + up) ^ up) | equal
            no_gain, loss = (level | up) & ~down, up & level
            gain = ~(no_gain + no_gain)
            np.bitwise_and(gain, level, out=down)
            np.bitwise_or(loss + loss, ~(gain | level), out=up)
        ups, downs = (
            np.bitwise_count(bits & mask).astype(np.int32) for bits in (rises, falls)
        )
        return self.lengths[rows] + ups - downs
