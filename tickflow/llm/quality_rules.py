"""Document quality rules, evaluated as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects only performance. Each rule's cost and
rejection rate are estimated on a sample. Rules then run in descending order of rejections per unit cost,
which is optimal for independent filters, and each is applied only to documents that passed all earlier rules.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tickflow.llm.arrays import (
    Texts,
    run_start_mask,
    segment_ids,
    slice_batches,
    segment_sums,
)
from tickflow.llm.corpus import bounded_sample, named, text_bytes, with_computed_columns

SYMBOLS = b"#*$%&|<>"


class Measures:
    """Lazily computed, cached metrics for a batch of texts. Words are delimited by ASCII whitespace."""

    def __init__(self, texts: Texts):
        self._texts = texts

    def only(self, mask: np.ndarray) -> "Measures":
        """Filter to the texts selected by ``mask``, preserving metrics that are already cached."""
        if mask.all():
            return self
        filtered = Measures(Texts.of(self._texts.arrow().filter(mask)))
        filtered.__dict__.update(
            {
                name: cached[mask]
                for name, cached in vars(self).items()
                if name[0] != "_"
            }
        )
        return filtered

    def _count(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), self._texts.offsets))

    def _count_bytes(self, byte_values: bytes) -> np.ndarray:
        return self._count(np.isin(np.arange(256), list(byte_values))[self._texts.data])

    @cached_property
    def _words(self) -> tuple[pa.Array, np.ndarray]:
        return self._texts.word_array()

    @cached_property
    def _coded_words(self) -> pa.DictionaryArray:
        return self._words[0].dictionary_encode()

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(
            self._words[1] if "_words" in vars(self) else self._texts.words().offsets
        )

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return np.diff(self._texts.offsets) - self._count(
            self._texts.spaces() | (self._texts.data >> 6 == 0b10)
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count_bytes(SYMBOLS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count(self._texts.data - np.uint8(ord("A")) < 26)

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._count(self._texts.data - np.uint8(ord("0")) < 10)

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing a letter from any script."""
        encoded = self._coded_words
        has_letter = pc.match_substring_regex(
            encoded.dictionary.view(pa.string()), r"\pL"
        ).to_numpy(False)
        return segment_sums(has_letter[encoded.indices.to_numpy()], self._words[1])

    def _lines(self) -> Iterator[list[bytes]]:
        for text in self._texts.arrow().to_pylist():
            yield [line for line in text.split(b"\n") if line.strip()]

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.fromiter(map(len, self._lines()), np.int64)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return np.fromiter(
            (len(lines) - len(set(lines)) for lines in self._lines()), np.int64
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by trigrams that repeat within the text, including first occurrences."""
        offsets = self._words[1]
        word_ids = self._coded_words.indices.to_numpy().astype(np.int64)
        text_ids = segment_ids(offsets)
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        keys = text_ids[starts] << 32 | word_ids[starts]
        for step in (1, 2, None):
            order = np.argsort(keys)
            is_run_start = run_start_mask(keys[order])
            is_repeated = ~(
                is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)]
            )
            starts = starts[order[is_repeated]]
            if step:
                keys = (
                    np.cumsum(is_run_start)[is_repeated] << 32 | word_ids[starts + step]
                )
        is_covered = np.zeros(len(word_ids), bool)
        is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
        return segment_sums(is_covered, offsets)


class Rule(NamedTuple):
    """A named predicate that returns a mask of the texts to reject."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


BASE_RULES = (
    Rule("too_short", lambda metrics: metrics.n_words < 50),
    Rule(
        "repetitive",
        lambda metrics: 100 * metrics.n_repeat_words > 50 * metrics.n_words,
    ),
)
# Most thresholds come from Rae et al. (2021), appendix A. No rule relies on language-specific stop words, but
# too_short and odd_word_length assume space-delimited words, so omit them for Chinese, Japanese or Thai.
RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda metrics: (metrics.word_chars < 3 * metrics.n_words)
        | (metrics.word_chars > 10 * metrics.n_words),
    ),
    Rule("symbols", lambda metrics: 10 * metrics.n_symbols > metrics.n_words),
    Rule(
        "few_letters", lambda metrics: 10 * metrics.n_letter_words < 8 * metrics.n_words
    ),
    Rule("repeated_lines", lambda metrics: 2 * metrics.n_dup_lines > metrics.n_lines),
    Rule("shouting", lambda metrics: 2 * metrics.n_capitals > metrics.word_chars),
    Rule("digits", lambda metrics: 2 * metrics.n_digits > metrics.word_chars),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> DataFrame:
    """Run each ``rule`` in isolation on a sample and return its CPU ``seconds`` and ``rejected`` count."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slice_batches(batches):
            for rule in rules:
                start_time = time.thread_time()
                n_rejected = int(rule.rejects(Measures(texts)).sum())
                yield pa.record_batch(
                    {
                        "rule": [rule.name],
                        "seconds": [time.thread_time() - start_time],
                        "rejected": [n_rejected],
                    }
                )

    sample = bounded_sample(docs, sample_size, "text").select(text_bytes())
    batch_stats = sample.mapInArrow(
        profile_batches, "rule string, seconds double, rejected long"
    )
    return batch_stats.groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")
    )


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> list[Rule]:
    """Sort ``rules`` by rejections per second, descending. Rules with no rejections are ordered cheapest first."""
    estimates = profile_rules(docs, rules, sample_size).collect()
    scores = {
        name: (n_rejected + 0.5) / max(seconds, 1e-9)
        for name, seconds, n_rejected in estimates
    }
    return sorted(rules, key=lambda rule: -scores.get(rule.name, 0))


def apply_rule_cascade(
    metrics: Measures, n_texts: int, rules: Sequence[Rule]
) -> np.ndarray:
    """Return a boolean mask of length ``n_texts`` marking the texts that pass every rule."""
    remaining_rows = np.arange(n_texts)
    for rule in rules:
        if not len(remaining_rows):
            break
        passed = ~rule.rejects(metrics)
        remaining_rows = remaining_rows[passed]
        metrics = metrics.only(passed)
    return np.isin(np.arange(n_texts), remaining_rows)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by the ``Measures`` metrics named in ``report`` and a ``kept`` flag.

    Rule order is estimated on at most ``sample_size`` texts and never affects the result. Null and empty
    texts have no words and count as too short. Duplicate rows get the same result.
    """
    ordered_rules = order_rules(docs, rules, sample_size)

    def evaluate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch, texts in slice_batches(batches):
            metrics = Measures(texts)
            yield batch, [
                *(getattr(metrics, name) for name in report),
                apply_rule_cascade(metrics, batch.num_rows, ordered_rules),
            ]

    result_schema = ", ".join([*(f"{name} long" for name in report), "kept boolean"])
    return with_computed_columns(docs, [text_bytes()], evaluate_batches, result_schema)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    packed = docs.select("text", struct(*map(named, docs.columns)).alias("row"))
    return (
        evaluate_quality(packed, rules, sample_size=sample_size)
        .filter("kept")
        .select("row.*")
    )
