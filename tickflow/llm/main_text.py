"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, and a single pass finds the token span with the highest sum.
Weights are fitted on labelled pages: word features are rewarded by their probability of being content, and tag
features are penalized by their probability of not being content. Words that the markup flags as boilerplate
score zero unless the labels show them to be content.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.arrays import slice_batches
from tickflow.llm.corpus import (
    bounded_sample,
    named,
    passthrough_columns,
    text_bytes,
    with_computed_columns,
)
from tickflow.llm.page_tokens import (
    CERTAIN,
    INSIDE,
    MENTIONED,
    NAMED,
    OUTSIDE,
    Token,
    is_tag,
    find_article_blocks,
    tokenize,
)

# Penalty, in words, for a tag that never occurs in content. The paper uses this fixed value for all tags.
TAG_COST = 3.25
# Elements used for page layout rather than text structure.
_CONTAINER_TAGS = frozenset(
    "a article body center div head header html main other section".split()
)
# Strength of the content prior, as a token pseudo-count. Smooths features with few or no labels.
_PRIOR_TOKENS = 2


def label_by_markup(pages: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Sample up to ``sample_size`` pages and return ``html`` and ``main_text`` for those with article markup.

    These weak labels replace manual annotation: weights fitted on them also apply to pages without such markup.
    """

    def extract_article_text(page: str) -> str:
        tokens = tokenize(page)
        return _join_blocks(
            [token for token in tokens if token.hint not in (CERTAIN, NAMED)],
            find_article_blocks(tokens),
        )

    def label_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch, _ in slice_batches(batches):
            yield batch, [
                pa.array(map(extract_article_text, _decode_pages(batch)), pa.string())
            ]

    sample_df = bounded_sample(pages, sample_size, "html")
    return with_computed_columns(
        sample_df, [text_bytes("html")], label_batches, "main_text string"
    ).filter("main_text != ''")


def fit_weights(labelled_pages: DataFrame) -> dict[str, float]:
    """Fit feature weights on pages with ``html`` and a ``main_text`` label whose blocks are separated by blank lines.

    Words count as content if their block is in the label, and tags if they lie between the first and last matching
    block. Pages with no matching blocks are skipped. Pages with article markup contribute features both with and
    without that context. Features use only known element names and hints, so there are at most a few thousand.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in slice_batches(batches):
            total_counts, content_counts = Counter(), Counter()
            for page, label in zip(_decode_pages(batch), batch.column(1).to_pylist()):
                for feature, n, is_content in _iter_training_examples(
                    tokenize(page), set((label or "").split("\n\n"))
                ):
                    total_counts[feature] += n
                    content_counts[feature] += n * is_content
            if total_counts:
                yield pa.record_batch(
                    {
                        "feature": list(total_counts),
                        "n": list(total_counts.values()),
                        "hits": [content_counts[key] for key in total_counts],
                    }
                )

    counts_df = labelled_pages.select(text_bytes("html"), "main_text").mapInArrow(
        count_features, "feature string, n long, hits long"
    )
    totals_df = counts_df.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("hits"))
    return {
        feature: _feature_weight(feature, n, n_content)
        for feature, n, n_content in totals_df.collect()
    }


def _iter_training_examples(
    tokens: Sequence[Token], label_texts: set[str]
) -> Iterator[tuple[str, int, bool]]:
    if content_blocks := {
        block for block, text in _iter_text_blocks(tokens) if text in label_texts
    }:
        article_blocks = find_article_blocks(tokens)
        content_span = range(min(content_blocks), max(content_blocks) + 1)
        for token in tokens:
            for feature in {token.feature(), token.feature(article_blocks)}:
                yield feature, token.count, token.block in (
                    content_span if is_tag(feature) else content_blocks
                )


def extract_main_text(pages: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return ``pages`` with ``html`` replaced by the extracted ``text`` and ``n_chars``, its length in code points.

    Blocks in the highest-scoring region are joined by blank lines, with character references decoded and
    whitespace collapsed. Zero-scoring words are dropped. Null, empty and wordless pages produce an empty string.
    Ties go to the first region, and duplicate rows produce identical output.
    """
    weights = dict(weights)

    def extract_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch, _ in slice_batches(batches):
            texts = [extract_page_text(page, weights) for page in _decode_pages(batch)]
            yield batch, [
                pa.array(texts, pa.string()),
                pa.array(map(len, texts), pa.int64()),
            ]

    passthrough = [
        named(name) for name in passthrough_columns(pages, ["html", "text", "n_chars"])
    ]
    return with_computed_columns(
        pages,
        [text_bytes("html")],
        extract_batches,
        "text string, n_chars long",
        passthrough,
    )


def extract_page_text(page: str, weights: Mapping[str, float]) -> str:
    """Extract the main text of one page, expanding the highest-scoring region to block boundaries."""
    tokens = tokenize(page)
    scores = score_tokens(tokens, weights)
    start, stop = find_best_region(scores)
    filtered_tokens = [
        token for token, score in zip(tokens, scores) if score or not token.count
    ]
    return (
        _join_blocks(
            filtered_tokens, range(tokens[start].block, tokens[stop - 1].block + 1)
        )
        if stop
        else ""
    )


def score_tokens(tokens: Sequence[Token], weights: Mapping[str, float]) -> list[float]:
    features = list(
        map(partial(Token.feature, marked=find_article_blocks(tokens)), tokens)
    )
    page_weights = {
        feature: weights[feature] if feature in weights else _feature_weight(feature)
        for feature in set(features)
    }
    return [
        token.count * page_weights[feature] for token, feature in zip(tokens, features)
    ]


def find_best_region(scores: Sequence[float]) -> tuple[int, int]:
    """Return ``(start, stop)`` of the first maximum-sum subarray (Kadane), or ``(0, 0)`` if no sum is positive."""
    best_sum = 0.0
    region = (0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = (start, position + 1)
    return region


def _feature_weight(feature: str, n: int = 0, n_content: int = 0) -> float:
    """Compute the weight of a feature seen in ``n`` labelled tokens, of which ``n_content`` were content."""
    kind, *context = feature.split(", ")
    is_boilerplate = not {CERTAIN, NAMED, OUTSIDE}.isdisjoint(context)
    if is_tag(kind):
        prior = (
            0.95
            if INSIDE in context
            else (
                0.1
                if is_boilerplate
                else 0.6 if kind.strip("</>") in _CONTAINER_TAGS else 0.9
            )
        )
    else:
        is_ambiguous = INSIDE not in context and (
            kind.startswith("link") or MENTIONED in context
        )
        prior = 0.0 if is_boilerplate else 0.3 if is_ambiguous else 0.9
    content_prob = (n_content + prior * _PRIOR_TOKENS) / (n + _PRIOR_TOKENS)
    if is_tag(kind):
        return -TAG_COST * (1 - content_prob) ** 2
    return max(2 * content_prob - 1, 0.0) if is_boilerplate else content_prob


def _decode_pages(batch: pa.RecordBatch) -> list[str]:
    return [page.decode(errors="replace") for page in batch.column(0).to_pylist()]


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, str]]:
    for block, block_tokens in groupby(tokens, attrgetter("block")):
        if words := "".join(token.text for token in block_tokens).split():
            yield block, " ".join(words)


def _join_blocks(tokens: Sequence[Token], blocks: range) -> str:
    return "\n\n".join(
        text for block, text in _iter_text_blocks(tokens) if block in blocks
    )
