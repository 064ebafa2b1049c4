"""Find benchmark passages in documents with a prefix-filtered set join, in pure Spark SQL.

A window of a benchmark item is a set of shingles with their offsets. A document contains the window
if enough of those shingles appear at the same offsets. If up to ``m`` may be missing, at least one
of any ``m + 1`` must match, so only each window's ``m + 1`` rarest shingles are joined (one for
exact containment). Frequencies are counted over all documents, which keeps common phrases out of
the join.
"""

from itertools import filterfalse
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.storage import materialize_and_clean_shuffle
from staygauge.llm.rows import join_results, document_key, text_or_empty
from staygauge.llm.skew import salted_join

# Words are delimited by ASCII control characters, whitespace and punctuation.
_SEPARATORS = "".join(filterfalse(str.isalnum, map(chr, range(128))))
_NARROW_ROW_BYTES = 64


def _words() -> Column:
    """Tokenize the text with translate and split, which is several times faster than a regex."""
    spaces = " " * len(_SEPARATORS)
    cleaned = F.translate(
        text_or_empty(), ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(cleaned, " "), "")


def _shingle(words_col: str, position: Column, size: int) -> Column:
    return F.xxhash64(
        F.lit(size), *(F.get(words_col, position + i) for i in range(size))
    )


def _item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct windows. A window shorter than a shingle is a single shingle."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.withColumn("start", F.explode(starts))
    windows = exploded.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    )
    return windows.distinct().withColumn(
        "span", F.least(F.size("window"), F.lit(shingle_words))
    )


def _window_shingles(windows: DataFrame, spans: list[int]) -> DataFrame:
    offset = F.explode(F.sequence(F.lit(0), F.size("window") - F.col("span")))
    hashes = [
        F.when(F.col("span") == n, _shingle("window", F.col("offset"), n))
        for n in spans
    ]
    return windows.withColumn("offset", offset).withColumn(
        "shingle", F.coalesce(*hashes)
    )


def _document_shingles(
    docs: DataFrame, spans: list[int], window_words: int
) -> DataFrame:
    """Return one row per shingle, with the context words that any enclosing window could cover.

    With a broadcast join, Spark's generated code slices the context only for matching shingles.
    """
    keys = [value.alias(name) for name, value in document_key().items()]
    tokenized = docs.select(*keys, _words().alias("words"))
    exploded = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    shingles = [_shingle("words", F.col("position"), span) for span in spans]
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    return exploded.select(
        "doc",
        "variant",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
        (shingles[0] if len(spans) == 1 else F.explode(F.array(*shingles))).alias(
            "shingle"
        ),
    )


def _prefix_shingles(
    shingles: DataFrame, counts: DataFrame, min_containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that every match contains at least one."""
    n_shingles = F.size("window") - F.col("span") + 1
    min_overlap = F.ceil(n_shingles * min_containment - 1e-9)
    rarest_first = Window.partitionBy("item_id", "window").orderBy("count", "offset")
    counted = shingles.join(counts, "shingle", "left").fillna(0, "count")
    ranked = counted.withColumns(
        {"needed": min_overlap, "rank": F.row_number().over(rarest_first)}
    )
    return ranked.filter(
        (F.col("rank") <= n_shingles - min_overlap + 1) & (F.col("count") > 0)
    )


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    long_enough = F.col("n_words") >= length
    in_bounds = start.between(0, F.col("n_words") - length)
    context_pos = start - F.col("context_start") + 1

    def matches_at(offset: Column, size: Column) -> Column:
        return F.slice("context", context_pos + offset, size) == F.slice(
            "window", offset + 1, size
        )

    if min_containment == 1:
        is_contained = matches_at(F.lit(0), length)
    else:
        offsets = F.sequence(F.lit(0), length - F.col("span"))
        matching_offsets = F.filter(
            offsets, lambda offset: matches_at(offset, F.col("span"))
        )
        is_contained = F.size(matching_offsets) >= F.col("needed")
    matches = candidates.filter(F.when(long_enough & in_bounds, is_contained))
    return matches.select(
        "doc",
        "variant",
        "item_id",
        start.alias("start"),
        (start + length).alias("stop"),
    )


def _find_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    """Return one row per occurrence of a benchmark item's window in a document."""
    if window_words < 1 or shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "Sizes must be at least 1, and min_containment must lie in (0, 1]"
        )
    windows = materialize_and_clean_shuffle(
        _item_windows(benchmark, window_words, shingle_words)
    )
    row_bytes = (
        F.octet_length(F.array_join("window", ""))
        + 16 * window_words
        + _NARROW_ROW_BYTES
    )
    spans, index_bytes = windows.agg(F.collect_set("span"), F.sum(row_bytes)).first()
    spans = sorted(spans) or [shingle_words]
    max_prefix_size = int(window_words * (1 - min_containment)) + 1
    max_broadcast_bytes = (
        settings.max_broadcast_rows(docs.sparkSession) * _NARROW_ROW_BYTES
    )

    shingles = _window_shingles(windows, spans)
    join_keys = shingles.select("shingle").distinct()
    corpus = _document_shingles(docs, spans, window_words)
    if (index_bytes or 0) * max_prefix_size <= max_broadcast_bytes:
        counts = (
            corpus.join(F.broadcast(join_keys), "shingle", "semi")
            .groupBy("shingle")
            .count()
        )
        index = materialize_and_clean_shuffle(
            _prefix_shingles(shingles, counts, min_containment)
        )
        return _verify_candidates(
            corpus.join(F.broadcast(index), "shingle"), min_containment
        )
    counts = corpus.groupBy("shingle").count().join(join_keys, "shingle", "semi")
    index = materialize_and_clean_shuffle(
        _prefix_shingles(shingles, counts, min_containment)
    )
    salt = F.xxhash64("doc", "position")
    return _verify_candidates(
        salted_join(corpus, index, "shingle", "count", salt), min_containment
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits and collect the matched item ids."""
    doc_keys = ["doc", "variant"]
    hits = occurrences.groupBy(*doc_keys, "start", "stop").agg(
        F.collect_set("item_id").alias("items")
    )
    by_position = Window.partitionBy(*doc_keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = hits.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    numbered = flagged.withColumn("span_no", F.count_if("opens").over(by_position))
    all_items = F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
        "items"
    )
    spans = numbered.groupBy(*doc_keys, "span_no").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), all_items
    )
    return spans.groupBy(*doc_keys).agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("hits"),
        all_items,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Flag the words in each document that match a window of ``benchmark`` (item_id, text).

    Texts are compared word by word, ignoring ASCII case and punctuation. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches
    when the fraction of its shingles that match is at least ``min_containment``. Adds ``n_words``,
    ``n_hit``, ``hits`` (maximal spans in word positions), ``items`` (sorted ids of the matched
    items) and ``contaminated``.

    A null or empty text in either input has no words. Rows with the same item id count as one item;
    an item with a null id flags words but is not listed. Duplicate documents get the same result.
    """
    occurrences = _find_occurrences(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    with_word_counts = docs.withColumn("n_words", F.size(_words()).cast("bigint"))
    return join_results(
        with_word_counts, _merge_spans(occurrences), document_key()
    ).withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "hits": F.coalesce("hits", F.array()),
            "items": F.coalesce("items", F.array()),
            "contaminated": F.col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged.

    The texts are shuffled only if there are too many contaminated documents to broadcast.
    """
    occurrences = _find_occurrences(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    contaminated = materialize_and_clean_shuffle(
        occurrences.select("doc", "variant").distinct()
    )
    if contaminated.count() <= settings.max_broadcast_rows(docs.sparkSession):
        contaminated = F.broadcast(contaminated)
    return join_results(docs, contaminated, document_key(), "anti")
