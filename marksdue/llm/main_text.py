"""Extract the main text of web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores, using weights estimated from labelled
pages. A single linear scan finds the contiguous token range with the maximum sum, and the blocks
that overlap it form the article.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.llm.html_tokens import LAYOUT_BLOCK_TAGS, Token, tokenize
from marksdue.runtime import collect_small, repartition_for_parallelism

# Smoothing prior: PRIOR_SHARES is the assumed probability that each token kind occurs inside the
# article, and PRIOR_TOKENS is the pseudocount that weights it against the labelled data.
PRIOR_TOKENS = 20
PRIOR_SHARES = {
    "heading": 0.7,
    "paragraph": 0.9,
    "item": 0.5,
    "loose": 0.6,
    "link": 0.1,
    "<a>": 0.7,
    "</a>": 0.7,
    "<furniture>": 0.1,
} | {
    tag: 0.1
    for name in LAYOUT_BLOCK_TAGS - {"header", "hgroup", "section"}
    for tag in (f"<{name}>", f"</{name}>")
}
PRIOR_SHARE_OF_OTHER_TAGS = 0.95
# Probabilities are clamped to these bounds to keep word scores positive and tag scores negative.
LEAST_SHARE, GREATEST_SHARE = 0.001, 0.995

_PRIOR_BY_ZONE = {"inside": GREATEST_SHARE, "outside": LEAST_SHARE, "margin": 0.02}


@dataclass(frozen=True)
class TokenWeights:
    """In-article and total token counts from labelled pages, keyed by token kind and location."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def of(self, kind: str, location: str) -> float:
        """Return the smoothed in-article probability for a word, or the log probability for a tag."""
        in_article, total = self.counts.get((kind, location), (0, 0))
        prior = _PRIOR_BY_ZONE.get(location) or PRIOR_SHARES.get(
            kind, PRIOR_SHARE_OF_OTHER_TAGS
        )
        prob = (in_article + PRIOR_TOKENS * prior) / (total + PRIOR_TOKENS)
        prob = min(max(prob, LEAST_SHARE), GREATEST_SHARE)
        return math.log(prob) if kind.startswith("<") else prob


def fit_weights(pages: DataFrame, label: str | None = None) -> TokenWeights:
    """Fit token weights on the ``html`` of all labelled pages.

    The optional ``label`` column holds each page's ground-truth main text, with blocks joined as in
    ``extract_main_text``. Pages without a label fall back to their ``<article>`` element, and pages
    with neither are ignored. Tokens are counted by both zone and mark, so weights are also learned
    for pages without ``<article>`` markup.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, ground_truth in zip(*batch.columns):
                tokens = tokenize(html.as_py() or "")
                article_range = _find_labelled_region(tokens, ground_truth.as_py())
                for idx, token in enumerate(tokens if article_range else []):
                    for location in filter(None, (token.zone, token.mark)):
                        counts[token.kind, location, idx in article_range] += _size(
                            token
                        )
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(columns, ["kind", "place", "within", "tokens"])

    labelled_df = pages.select(
        "html", (F.col(label) if label else F.lit(None)).cast("string")
    )
    totals_df = (
        repartition_for_parallelism(labelled_df, "html")
        .mapInArrow(
            count_tokens, "kind string, place string, within boolean, tokens bigint"
        )
        .groupBy("kind", "place")
        .agg(F.expr("sum(IF(within, tokens, 0))"), F.sum("tokens"))
    )
    rows = collect_small(totals_df, "kinds of token")
    return TokenWeights(
        {
            (kind, location): (in_article, total)
            for kind, location, in_article, total in rows
        }
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add a ``text`` column with each page's article text, replacing any existing ``text`` column.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line. Rows are processed independently, regardless of their
    other columns. Null or empty ``html``, or a page with no words, produces an empty string. If
    several regions tie for the best score, the first is used.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        get_weight, texts = cache(weights.of), []
        for html in htmls:
            tokens = tokenize(html.as_py() or "")
            scores = [
                get_weight(token.kind, token.mark or token.zone) * _size(token)
                for token in tokens
            ]
            selected_blocks = {tokens[idx].block for idx in find_max_sum_region(scores)}
            block_texts = _get_block_texts(
                [token for token in tokens if token.block in selected_blocks]
            )
            texts.append("\n\n".join(block_texts.values()).encode())
        return pa.array(texts, pa.string())

    return repartition_for_parallelism(pages, "html").withColumn(
        "text", extract("html")
    )


def find_max_sum_region(scores: Sequence[float]) -> range:
    """Return the first maximum-sum range (Kadane's algorithm), or an empty one if none is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for idx, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = idx, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = range(start, idx + 1)
            best_sum = running_sum
    return best_range


def _size(token: Token) -> int:
    return 1 if token.kind.startswith("<") else len(token.text.split())


def _get_block_texts(tokens: list[Token]) -> dict[int, str]:
    parts_by_block = defaultdict(list)
    for token in tokens:
        parts_by_block[token.block].append(token.text)
    texts = {
        block: " ".join("".join(parts).split())
        for block, parts in parts_by_block.items()
    }
    return {block: text for block, text in texts.items() if text}


def _find_labelled_region(tokens: list[Token], ground_truth: str | None) -> range:
    """Return the token index range from the labelled article's first word to its last."""
    text_tokens = [
        (idx, token) for idx, token in enumerate(tokens) if token.text.strip()
    ]
    if ground_truth is None:
        article_indices = [idx for idx, token in text_tokens if token.mark == "inside"]
    else:
        block_texts = _get_block_texts(tokens)
        labelled_blocks = set(ground_truth.split("\n\n"))
        article_indices = [
            idx
            for idx, token in text_tokens
            if block_texts[token.block] in labelled_blocks
        ]
    return (
        range(article_indices[0], article_indices[-1] + 1)
        if article_indices
        else range(0)
    )
