"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A benchmark item is much shorter than a long document, so their Jaccard similarity is uninformative and LSH
banding would miss the match. Items are instead partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and
each partition uses bottom-k MinHash sketches, with k derived from its maximum item size and the threshold. A
document's sketch consists of its hashes up to the maximum sketch value of the partitions whose items it is large
enough to contain. A document that meets the threshold for an item must contain part of the item's sketch, so
there are no false negatives. Items shorter than a shingle are partitioned by their own width.

A size-bounded Bloom filter over the item sketches discards nearly all document hashes during the scan, so
even a large benchmark does not shuffle the corpus. Candidates are verified against the actual shingles.
Everything runs on the JVM.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickflow.llm.corpus import (
    KEY_COLUMNS,
    ScratchStore,
    key_columns,
    to_keyed_rows,
    scratch,
    salted_join,
    store,
)
from tickflow.session import broadcast_if_small

# Extra sketch values beyond the number a match may be missing; also the minimum hit count for a candidate.
_MARGIN = 2
# The Bloom filter has one 64-bit word per sketch value, capped at 32 MB. Each value sets a few bits in one word.
_MAX_FILTER_WORDS = 2**22
_BLOOM_FILTER_PROBES = 4
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    min_words: int = 3,
) -> DataFrame:
    """Return the document-item pairs where the document has at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The result has ``doc_id``, ``item_id``, ``n_shingles``
    (of the item), ``n_shared`` and ``containment``. Words are lowercased runs of letters and digits, so matching
    ignores punctuation. An item with fewer than ``width`` words is a single shingle and matches wherever its
    words appear consecutively. To avoid chance matches, an item with fewer than ``min_words`` words only matches
    a text consisting of exactly those words. Null texts and texts without words never match; duplicate rows count once.
    """
    return _find_matches(docs, benchmark, threshold, width, min_words).drop(
        *KEY_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    min_words: int = 3,
) -> DataFrame:
    """Return ``docs`` without the documents flagged by ``find_contamination``."""
    matched_keys = store(
        _find_matches(docs, benchmark, threshold, width, min_words)
        .select(KEY_COLUMNS)
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(broadcast_if_small(matched_keys), KEY_COLUMNS, "anti")
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float, width: int, min_words: int
) -> DataFrame:
    min_containment = Fraction(str(threshold))
    if not 0 < min_containment <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1.")
    with scratch(docs.sparkSession) as scratch_store:
        items = scratch_store(
            _prepare_benchmark_items(benchmark, min_containment, width, min_words)
        )
        texts = docs.select(*key_columns(), "doc_id", "text")
        candidates = _find_candidates(
            texts,
            scratch_store(_build_sketches(items, min_containment, width)),
            width,
            scratch_store,
        )
        # Group items by document, so an item that matches many documents doesn't shuffle all their texts to one task.
        item_info = struct("item_id", "shingles", "n_shingles", "needed").alias("about")
        pairs = salted_join(
            scratch_store(candidates),
            items.select("item", "width", item_info),
            ["item"],
            by=KEY_COLUMNS,
        )
        items_by_doc = scratch_store(
            pairs.groupBy(*KEY_COLUMNS, "width").agg(
                collect_list("about").alias("items")
            )
        )
        shingled = (
            texts.join(
                broadcast_if_small(items_by_doc.select(KEY_COLUMNS)),
                KEY_COLUMNS,
                "semi",
            )
            .dropDuplicates(KEY_COLUMNS)
            .join(items_by_doc, KEY_COLUMNS)
            .select(
                *KEY_COLUMNS,
                "doc_id",
                "items",
                "width",
                _evaluate_once(_words()).alias("words"),
            )
            .select(
                *KEY_COLUMNS,
                "doc_id",
                "items",
                _evaluate_once(_shingles()).alias("held"),
            )
            .select(*KEY_COLUMNS, "doc_id", "held", inline("items"))
        )
        overlaps = shingled.withColumn(
            "n_shared", size(array_intersect("held", "shingles")).cast("long")
        )
        containment = (col("n_shared") / col("n_shingles")).alias("containment")
        columns = (
            *KEY_COLUMNS,
            "doc_id",
            "item_id",
            "n_shingles",
            "n_shared",
            containment,
        )
        return store(overlaps.filter("n_shared >= needed").select(*columns))


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so the optimizer can't inline and re-evaluate it at each use."""
    return explode(array(expr))


def _words() -> Column:
    return array_remove(split(lower(col("text").cast("string")), _NON_WORD_PATTERN), "")


def _shingle_starts() -> Column:
    return sequence(lit(0), greatest(size("words") - col("width"), lit(0)))


def _shingles() -> Column:
    return transform(
        _shingle_starts(),
        lambda start: array_join(F.slice("words", start + 1, col("width")), " "),
    )


def _shingle_hashes(rows: DataFrame, widest: int) -> DataFrame:
    """Explode each row into one ``hash`` per ``width``-word shingle, using codegen without building shingle strings."""
    word_cols = [
        when(col("width") > i, get("words", col("start") + i)) for i in range(widest)
    ]
    return rows.select("*", explode(_shingle_starts()).alias("start")).withColumn(
        "hash", xxhash64("width", *word_cols)
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, threshold: Fraction, width: int, min_words: int
) -> DataFrame:
    """Deduplicate items and add their shingles, shingle ``width``, minimum overlap (``needed``) and size ``partition``."""
    tokenized = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", _evaluate_once(_words()).alias("words"))
    )
    n_words = size("words")
    return (
        tokenized.filter(n_words > 0)
        .withColumn(
            "width", when(n_words.between(min_words, width), n_words).otherwise(width)
        )
        .withColumn("shingles", array_distinct(_shingles()))
        .withColumn("n_shingles", size("shingles").cast("long"))
        .withColumn(
            "needed",
            F.expr(
                f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
            ),
        )
        .withColumn("partition", length(F.bin("n_shingles")))
        .withColumn("item", monotonically_increasing_id())
    )


def _build_sketches(items: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return each item's bottom-k hashes and the minimum number of ``hits`` a matching document must have."""
    max_size = F.expr("shiftleft(1L, partition) - 1")
    sketch_size = (
        floor(
            max_size
            * (threshold.denominator - threshold.numerator)
            / threshold.denominator
        )
        + _MARGIN
    )
    return (
        _shingle_hashes(items, width)
        .select("item", "width", "partition", "n_shingles", "needed", "hash")
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("item").orderBy("hash"))
        )
        .filter(col("rank") <= sketch_size)
        .withColumn(
            "hits",
            least(sketch_size, col("n_shingles")) - (col("n_shingles") - col("needed")),
        )
        .select("hash", "item", "hits", "width", "partition", "needed")
    )


def _bloom_filter_predicate(sketches: DataFrame) -> Column:
    """Test ``hash`` for membership in the materialized ``sketches``, with rare false positives and no false negatives."""
    n_words = min(max(sketches.count(), 1024), _MAX_FILTER_WORDS)
    word_idx = pmod(shiftright("hash", 6 * _BLOOM_FILTER_PROBES), n_words).cast("int")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {6 * n}) & 63))"
            for n in range(_BLOOM_FILTER_PROBES)
        )
    )
    zeros = sketches.sparkSession.range(n_words).select(
        col("id").cast("int").alias("word"), lit(0).alias("bits")
    )
    filter_words = (
        zeros.union(sketches.select(word_idx, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom_filter = filter_words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return get(bloom_filter, word_idx).bitwiseAND(mask) == mask


def _document_sketches(texts: DataFrame, sketches: DataFrame, widest: int) -> DataFrame:
    """Return the document key and ``hash`` of shingles that may be in the sketch of an item the document could contain."""
    # Safe to collect: there is only one row per short width and per power of two.
    partitions = (
        sketches.groupBy("width", "partition")
        .agg(F.min("needed"), F.max("hash"))
        .collect()
    )
    widths = array(*map(lit, sorted({row.width for row in partitions}))).cast(
        "array<int>"
    )
    n_shingles = greatest(size("words") - col("width") + 1, lit(1))
    upper_bounds = [
        when(
            (col("width") == width) & (n_shingles >= min_overlap),
            lit(max_hash).cast("long"),
        )
        for width, _, min_overlap, max_hash in partitions
    ]
    upper_bound = array_max(array(lit(None).cast("long"), *upper_bounds))
    tokenized = texts.select(
        *KEY_COLUMNS, _evaluate_once(_words()).alias("words")
    ).filter(size("words") > 0)
    hashed = _shingle_hashes(
        tokenized.withColumn("width", explode(widths)).withColumn(
            "ceiling", upper_bound
        ),
        widest,
    )
    hashed = hashed.select(
        *KEY_COLUMNS, "ceiling", _evaluate_once(col("hash")).alias("hash")
    )
    return (
        hashed.filter(
            (col("hash") <= col("ceiling")) & _bloom_filter_predicate(sketches)
        )
        .drop("ceiling")
        .distinct()
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, widest: int, keep: ScratchStore
) -> DataFrame:
    """Return the document key and ``item`` of each pair whose sketches share enough hashes."""
    matches = salted_join(
        keep(_document_sketches(texts, sketches, widest)),
        sketches,
        ["hash"],
        by=KEY_COLUMNS,
    )
    hit_counts = matches.groupBy(*KEY_COLUMNS, "item", "hits").agg(
        count("*").alias("n_hits")
    )
    return hit_counts.filter("n_hits >= hits").select(*KEY_COLUMNS, "item")
