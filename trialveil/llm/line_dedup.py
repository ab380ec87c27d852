"""Remove near-duplicates of earlier lines in a corpus using an exact set-similarity join.

Each line is represented as its set of words, ordered from rare to common. Two similar lines must
share a word within a short prefix of that order, so only prefixes are joined. The join condition
applies the length and positional filters of Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008), and the bitmap filter of Sandes et al. (2020). Candidate pairs are then
verified on their words. The filters have no false negatives, and this module uses only the
DataFrame API. Texts are tokenized once; counting, ordering and verification all read the staged
word hashes.

Groups of duplicates are never expanded into all pairs. Identical lines are deduplicated before
tokenization. *Hot tokens*, which many similar lines share, bypass pair generation: their lines are
filtered and verified in semi-joins, which stop at each line's first match.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    bit_count,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trialveil.errors import ConfigurationError
from trialveil.functions.text import named
from trialveil.llm import line_join
from trialveil.llm.line_sets import JaccardMatcher
from trialveil.llm.staging import DIGEST_COLUMNS, digest, staged
from trialveil.operators.frames import union_all
from trialveil.operators.joins import broadcast_if_small, split_by_bloom_filter
from trialveil.session import discard, settings, get_shuffle_partitions

# Word frequencies are counted in hash slots. Collisions inflate counts, which only affects speed.
SLOT_BITS = 18
FREQUENCY_SLOTS = 1 << SLOT_BITS

# Lowest rank in the 4096 most frequent slots, which cover about half the words in typical text.
FIRST_COMMON_RANK = (1 << 63) - (4096 << (64 - SLOT_BITS))

# A counting task emits nearly every slot regardless of input size, so each reads several partitions.
PARTITIONS_PER_COUNT = 4

# Two adjacent prefix tokens are hot if this many lines share them. They are detected in a sample
# that is expected to contain SAMPLES_PER_HOT_TOKEN lines for a pair at the threshold.
MIN_HOT_TOKEN_COUNT = 32
SAMPLES_PER_HOT_TOKEN = 4

# A size class spans this multiple of the maximum size ratio between two matching lines.
CLASS_WIDTH = 2

BITMAP_COLUMNS = ["bits_rare", "bits_common"]
INLINE_WHITESPACE = " \t\r"

JOIN_SETTINGS = {
    # The JVM lowercases text several times faster than ICU, which is Spark's default.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Hashes overflow Parquet dictionaries, so building one for each staged table is wasted work.
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    # The legacy list format avoids wrapping every element in its own group.
    "spark.sql.parquet.writeLegacyFormat": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Small enough for a batch of lines and all their words to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # With ANSI mode off, casting a hash to a narrower type keeps its low bits.
    "spark.sql.ansi.enabled": "false",
    # Collected lists are short. By default Spark falls back to sort-based aggregation at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}


@dataclass(frozen=True)
class _JaccardBounds:
    """Bounds implied by a Jaccard similarity of at least ``p / q``, in exact integer arithmetic."""

    p: int
    q: int

    def is_enough(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap.cast("long") * (self.p + self.q)
            >= (size_a + size_b).cast("long") * self.p
        )

    def prefix_length(self, size: Column) -> Column:
        return (size.cast("long") * (self.q - self.p) / self.q).cast("int") + 1

    def shortest_match(self, size: Column) -> Column:
        return size - self.prefix_length(size) + 1

    def size_class(self, size: Column) -> Column:
        """Return the lower bound of the size class. Matches are in the same or adjacent classes."""
        starts = [1]
        while (
            self.p
            and (start := -(-starts[-1] * CLASS_WIDTH * self.q // self.p)) < 1 << 31
        ):
            starts.append(start)
        case_expr = when(size < 1, 0)
        for start, next_start in pairwise(starts):
            case_expr = case_expr.when(size < next_start, start)
        return case_expr.otherwise(starts[-1])

    def may_match(self) -> Column:
        """Build the bitmap and positional filters for prefix entries ``a`` and ``b``.

        Both are upper bounds on the overlap. Each differing bit implies an unshared word, and the
        overlap cannot exceed either line's token count from this position on (``rest``), which is
        at most its size.
        """
        sizes = col("a.size"), col("b.size")
        rare_diff, common_diff = (
            bit_count(col(f"a.{c}").bitwiseXOR(col(f"b.{c}"))) for c in BITMAP_COLUMNS
        )
        bitmap_bound = shiftright(sizes[0] + sizes[1] - rare_diff - common_diff, 1)
        positional_bound = least("a.rest", "b.rest")
        return self.is_enough(bitmap_bound, *sizes) & self.is_enough(
            positional_bound, *sizes
        )


def remove_repeated_lines(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    native: bool = True,
    min_crowd: int = MIN_HOT_TOKEN_COUNT,
    n_waves: int = 2,
) -> DataFrame:
    """Return every row, with lines that match an earlier line removed from its ``text``.

    Lines match if the Jaccard similarity of their sets of lowercased words, split on spaces, tabs
    and carriage returns, is at least ``threshold``. Lines are ordered by ``doc_id`` and then by
    position, and an earlier line counts even if it is itself removed. ``n_lines`` and ``n_removed``
    count non-blank lines and overwrite existing columns with those names. Other columns pass
    through. The join runs in ``n_waves`` passes to reduce peak disk usage.

    If ``native`` is false, the ``line_join`` implementation is used. It gives the same result, but
    requires Python on the executors and an integer ``doc_id``.

    Blank lines are always kept, so null and empty texts are unchanged. Lines and texts are never
    truncated for comparison. Null IDs sort last, and different texts with the same ID are ordered
    by hash. Rows with the same ID and text are treated as one document and get the same result.
    Empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ConfigurationError("the threshold must lie above 0 and at most at 1")
    bounds = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    key = digest(col("doc_id"), col("text"))
    texts = documents.select("doc_id", *key, "text")
    if native:
        kept_lines = _find_kept_lines(texts, bounds, min_crowd, n_waves)
    else:
        kept_lines = line_join.find_kept_lines(
            texts, JaccardMatcher(bounds.p, bounds.q), n_waves
        )
    rows = documents.select(*key, struct(*map(named, documents.columns)).alias("row"))
    return _rebuild_text(rows.join(kept_lines, DIGEST_COLUMNS, "left"))


def _find_kept_lines(
    texts: DataFrame, bounds: _JaccardBounds, min_crowd: int, n_waves: int
) -> DataFrame:
    with settings(texts.sparkSession, JOIN_SETTINGS):
        word_sets = staged(_build_word_sets(texts))
        prefixes = staged(_build_prefixes(word_sets, bounds))
        hot_tokens = broadcast_if_small(_find_hot_tokens(prefixes, min_crowd))
        probes, index = (
            entries.join(hot_tokens, "token", "left_anti")
            for entries in _build_probes_and_index(prefixes, bounds)
        )
        wave_filters = [pmod("token", lit(n_waves)) == wave for wave in range(n_waves)]
        candidates = [
            _find_candidate_pairs(probes.filter(w), index.filter(w), bounds)
            for w in wave_filters
        ]
        hot_entries = _explode_prefixes(prefixes).join(hot_tokens, "token", "left_semi")
        candidates.append(_find_hot_token_candidates(hot_entries, bounds))
        discard(prefixes)
        duplicates = _find_later_duplicates(union_all(candidates), word_sets, bounds)

        unique_lines = word_sets.join(
            broadcast_if_small(duplicates), "line", "left_anti"
        ).select("place.*")
        # A document's lines are spread across partitions, so map-side aggregation would not help.
        by_document = unique_lines.repartition(*DIGEST_COLUMNS).groupBy(DIGEST_COLUMNS)
        kept_lines = staged(by_document.agg(collect_list("number").alias("kept")))
    discard(word_sets)
    return kept_lines


def _split_lines(text: Column) -> Column:
    """Split text into lines, normalizing separators to spaces, which Java splits without a regex."""
    has_tab_or_cr = text.contains("\t") | text.contains("\r")
    normalized = replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return split(when(has_tab_or_cr, normalized).otherwise(text), "\n")


def _is_blank(line: Column) -> Column:
    """Check whether a line is blank, short-circuiting on the first character for most lines."""
    return (F.ascii(line) <= ord(" ")) & (btrim(line, lit(INLINE_WHITESPACE)) == "")


def _word_hashes(line: Column) -> Column:
    """Return the 64-bit hashes of a line's distinct lowercased words."""
    hashes = transform(split(lower(line), " "), lambda word: xxhash64(word))
    return array_except(hashes, array(xxhash64(lit(""))))


def _slot(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 64 - SLOT_BITS)


def _slot_xor_masks(word_sets: DataFrame) -> Column:
    """Return an array of per-slot XOR masks that make hashes in rarer slots sort first."""
    spark = word_sets.sparkSession
    words = word_sets.select(explode_outer("words").alias("word"))
    slots = words.select(coalesce(_slot(col("word")), lit(0)).alias("slot"))
    zero_counts = spark.range(FREQUENCY_SLOTS, numPartitions=1).withColumn(
        "count", lit(0)
    )
    counts = (
        slots.groupBy("slot").count().union(zero_counts).groupBy("slot").sum("count")
    )

    def collect_sorted(major: Column, minor: Column) -> Column:
        return sort_array(collect_list(shiftleft(major, SLOT_BITS) + minor))

    def to_xor_mask(entry: Column) -> Column:
        position = entry - FREQUENCY_SLOTS // 2
        return shiftleft(
            shiftright(entry, SLOT_BITS).bitwiseXOR(position), 64 - SLOT_BITS
        )

    by_frequency = counts.agg(
        collect_sorted(col("sum(count)"), col("slot")).alias("entries")
    )
    positions = by_frequency.select(posexplode("entries").alias("position", "entry"))
    by_slot = collect_sorted(col("entry") % FREQUENCY_SLOTS, col("position"))
    n_tasks = get_shuffle_partitions(spark) // PARTITIONS_PER_COUNT
    count_conf = {
        "spark.sql.files.maxPartitionNum": str(
            max(n_tasks, spark.sparkContext.defaultParallelism)
        ),
        # Size the aggregate's fast hash map for all slots to avoid the slower second-level map.
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(SLOT_BITS),
    }
    with settings(spark, count_conf):
        return staged(
            positions.agg(transform(by_slot, to_xor_mask).alias("moves"))
        ).scalar()


def _build_word_sets(texts: DataFrame) -> DataFrame:
    """Return each distinct line's ID (``line``), first location (``place``), ``size`` and ``words``."""
    numbered = posexplode(_split_lines(col("text"))).alias("number", "content")
    lines = texts.select("doc_id", *DIGEST_COLUMNS, numbered).filter(
        ~_is_blank(col("content"))
    )
    location = struct(
        col("doc_id").isNull().alias("has_no_id"), "doc_id", *DIGEST_COLUMNS, "number"
    )
    # With a hash as the first key, the aggregate's sort rarely has to compare line contents.
    distinct_lines = lines.groupBy(xxhash64("content"), "content").agg(
        F.min(location).alias("place")
    )
    word_sets = distinct_lines.select(
        "place", _word_hashes(col("content")).alias("words")
    )
    line_id = monotonically_increasing_id().alias("line")
    return word_sets.select(line_id, "place", F.size("words").alias("size"), "words")


def _build_bitmap(tokens: Column) -> Column:
    """Build a 64-bit bitmap in which each token toggles one bit."""
    zero, one = (lit(value).cast("long") for value in (0, 1))

    def toggle_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(call_function("shiftleft", one, token))

    return aggregate(tokens, zero, toggle_bit)


def _build_prefixes(word_sets: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return each ``line`` with its ``size``, rare and common token bitmaps, and token ``prefix``.

    A word's rank is its hash, with the slot bits replaced by the slot's position in ascending
    frequency order. A token is a rank truncated to 32 bits. Token collisions produce false
    positives in the join, which the filters remove.
    """

    def rank(word: Column) -> Column:
        # Spark sorts an array much faster if its element type is non-nullable.
        return coalesce(word.bitwiseXOR(get("moves", _slot(word))), lit(0))

    # The sentinel sorts between the rare and common words, so a single sort also separates them.
    sentinel = lit(FIRST_COMMON_RANK)
    ranks = sort_array(concat(transform("words", rank), array(sentinel))).alias("ranks")
    ranked = word_sets.withColumn("moves", _slot_xor_masks(word_sets)).select(
        "line", "size", ranks
    )
    # Direct inputs to higher-order functions get no codegen, so each step creates its own columns.
    n_rare = array_position("ranks", sentinel).cast("int") - 1
    truncated = ranked.withColumns(
        {"tokens": col("ranks").cast("array<int>"), "n_rare": n_rare}
    )
    rare = F.slice("tokens", 1, "n_rare")
    common = F.slice("tokens", col("n_rare") + 2, "size")
    split_tokens = truncated.withColumns({"rare": rare, "common": common})
    bitmaps = [
        _build_bitmap(col(part)).alias(name)
        for part, name in zip(["rare", "common"], BITMAP_COLUMNS)
    ]
    prefix = F.slice(concat("rare", "common"), 1, bounds.prefix_length(col("size")))
    return split_tokens.select("line", "size", *bitmaps, prefix.alias("prefix"))


def _explode_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return a row per prefix ``token`` with its predecessor (``before``) and suffix size (``rest``)."""
    entries = prefixes.select("*", posexplode("prefix").alias("position", "token"))
    return entries.select(
        "token",
        get("prefix", col("position") - 1).alias("before"),
        (col("size") - col("position")).alias("rest"),
        *prefixes.drop("prefix").columns,
    )


def _find_hot_tokens(prefixes: DataFrame, min_crowd: int) -> DataFrame:
    """Detect hot tokens in a sample. Sampling affects a token's join strategy, never the result."""
    sampled = prefixes.sample(min(SAMPLES_PER_HOT_TOKEN / min_crowd, 1.0), seed=0)
    # Use the bitmaps as the first token's predecessor to also detect variants of one short word set.
    prev_token = coalesce("before", F.hash(*BITMAP_COLUMNS)).alias("before")
    pair_counts = _explode_prefixes(sampled).groupBy(prev_token, "token").count()
    hot_pairs = pair_counts.filter(
        col("count") >= min(SAMPLES_PER_HOT_TOKEN, min_crowd)
    )
    pair_tokens = explode(array("before", "token")).alias("token")
    return staged(hot_pairs.select(pair_tokens).distinct())


def _build_probes_and_index(
    prefixes: DataFrame, bounds: _JaccardBounds
) -> list[DataFrame]:
    """Build the probe (longer line) and index (shorter line) sides of the prefix join.

    The longer line probes with its full prefix, while only the start of the shorter line's prefix
    is indexed. The join ``key`` hashes a token with the shorter line's size class, so lines of very
    different sizes are never compared.
    """
    size = col("size")
    suffix_size = col("rest")
    size_class = col("size_class")
    size_classes = array(bounds.size_class(col("shortest")), bounds.size_class(size))
    with_min_size = prefixes.withColumn("shortest", bounds.shortest_match(size))
    probe_prefixes = with_min_size.withColumn(
        "size_class", explode(array_distinct(size_classes))
    )
    index_prefixes = prefixes.withColumn("size_class", bounds.size_class(size))
    probes = _explode_prefixes(probe_prefixes).filter(
        bounds.is_enough(suffix_size, size, size_class)
    )
    index = _explode_prefixes(index_prefixes).filter(
        bounds.is_enough(suffix_size, size, size)
    )
    # An unsigned 32-bit key limits the join's radix sort to four bytes.
    join_key = shiftrightunsigned(xxhash64("token", size_class), 32)
    return [side.withColumn("key", join_key) for side in (probes, index)]


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return each pair of lines that shares a key and passes the filters as a two-row ``group``."""
    a_size, b_size = col("a.size"), col("b.size")
    is_longer = (a_size > b_size) | (
        (a_size == b_size) & (col("a.line") > col("b.line"))
    )
    join_conditions = [col("a.key") == col("b.key"), bounds.may_match(), is_longer]
    pairs = probes.alias("a").join(index.alias("b"), join_conditions)
    distinct_pairs = pairs.select("a.line", "a.size", "b.line", "b.size").distinct()
    line_structs = [
        struct(f"{side}.line", col(f"{side}.size").alias("rest")) for side in "ab"
    ]
    group = xxhash64("a.line", "b.line").alias("group")
    members = staged(distinct_pairs.select(group, inline(array(line_structs))))
    # These pairs already passed the bitmap filter, so use zeroed bitmaps that will pass it again.
    return members.withColumns(dict.fromkeys(BITMAP_COLUMNS, lit(0).cast("long")))


def _find_hot_token_candidates(entries: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return lines that may match another line with the same token, using the token as ``group``."""
    hot_entries = staged(entries.drop("before"))
    join_conditions = [col("a.token") == col("b.token"), bounds.may_match()]
    is_other_line = col("a.line") != col("b.line")
    members = hot_entries.alias("a").join(
        hot_entries.alias("b"), [*join_conditions, is_other_line], "left_semi"
    )
    return staged(
        members.select(col("token").alias("group"), "line", "rest", *BITMAP_COLUMNS)
    )


def _find_later_duplicates(
    candidates: DataFrame, word_sets: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return each ``line`` whose word set matches that of an earlier line in one of its groups."""
    candidate_sets, _ = split_by_bloom_filter(word_sets, candidates, ["line"])
    members = candidate_sets.join(candidates.distinct(), "line")

    overlap = F.size(array_intersect("a.words", "b.words"))
    is_similar = bounds.is_enough(overlap, col("a.size"), col("b.size"))
    # Referencing ``line`` on both sides gives them the same columns, so Spark reuses the shuffle.
    is_later = (col("a.line") != col("b.line")) & (col("a.place") > col("b.place"))
    should_verify = bounds.may_match() & is_later
    join_conditions = [
        col("a.group") == col("b.group"),
        when(should_verify, is_similar),
    ]
    duplicates = members.alias("a").join(
        members.alias("b"), join_conditions, "left_semi"
    )
    return staged(duplicates.select("line").distinct())


def _rebuild_text(rows: DataFrame) -> DataFrame:
    """Rebuild the text of each ``row`` from its blank lines and the lines listed in ``kept``."""
    with_lines = rows.select(
        "row",
        coalesce("kept", array().cast("array<int>")).alias("kept"),
        split("row.text", "\n").alias("lines"),
    )
    blank_indices = transform("lines", lambda line, i: when(_is_blank(line), i))
    with_blanks = with_lines.withColumn("blank", array_compact(blank_indices))
    line_indices = sort_array(concat("kept", "blank"))
    rebuilt_text = array_join(transform(line_indices, lambda i: col("lines")[i]), "\n")
    text = when(F.size("kept") == array_size("lines"), col("row.text")).otherwise(
        rebuilt_text
    )
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0)).cast("long")
    row = col("row").withField("text", text).withField("n_lines", n_lines)
    updated_row = row.withField("n_removed", n_lines - F.size("kept"))
    return with_blanks.select(updated_row.alias("row")).select("row.*")
