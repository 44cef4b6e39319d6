"""Exact Jaccard self-join on word n-grams, computed as a blocked product of the text-by-n-gram incidence matrix.

Multiplying the matrix by its transpose gives all pairwise intersection sizes. Only blocks that can contain a
link (a pair that meets the similarity threshold) are multiplied:

1. Deduplicate identical texts. Compute column sums per block to sort the n-grams by ascending frequency.
2. Apply prefix filtering. Two rows that meet the threshold must share a column in their *prefixes*, the rarest
   columns of each row. Prefix length depends on set size (Bayardo et al., "Scaling Up All Pairs Similarity
   Search", 2007). Most rows share no prefix column.
3. Cluster prefix columns with similar rows into candidate *groups*. Partition each group's rows into *stripes*
   of bounded size. Each pair of stripes is one *tile* of the product, which emits one record per row, not per pair.

Counting links requires every tile. When only connected components are needed, rows already known to be
connected are not compared. The cost of a densely linked cluster is then linear in its size, although a row
with few or no links is still compared with its entire group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from stakewatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    plain,
    concat_ranges,
    run_start_mask,
    iter_group_chunks,
)
from stakewatch.llm.expressions import WORD_PATTERN, digest, index_range, null_to_empty
from stakewatch.llm.incidence import (
    label_connected_components,
    compute_intersection_sizes,
)
from stakewatch.llm.tables import pack_row, stored, unpack_row
from stakewatch.llm.tokens import (
    WHITESPACE_SPLIT_CLASSES,
    build_shingle_sets,
    hash_tokens,
)
from stakewatch.operators.graph import find_connected_components
from stakewatch.operators.joins import null_safe_join
from stakewatch.session import get_shuffle_partitions

_COLUMN_COUNTS = (
    "row_block long, column_block long, columns array<int>, counts array<long>"
)
_TILE = ["group", "left_stripe", "right_stripe"]
_SHINGLES_AT_ONCE = 300_000
_LEAST_STRIPE_ROWS = 100


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are linked when their shingle sets satisfy 100 * intersection >= ``percent`` * union.

    A shingle is ``n_words`` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter text
    forms a single shingle. Texts without words, including null texts, are never linked.
    """

    n_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 100"
            )

    def shingles(self, texts: pa.ChunkedArray) -> RaggedArray:
        """Return each text's shingle set as 64-bit hashes."""
        return build_shingle_sets(
            hash_tokens(
                RaggedArray.of_texts(pc.ascii_lower(plain(texts))),
                WHITESPACE_SPLIT_CLASSES,
            ),
            self.n_words,
        )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return one plus the maximum number of a set's shingles that can be missing from a linked set."""
        return (100 - self.percent) * size // 100 + 1

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


@dataclass(frozen=True)
class BlockingSettings:
    """Limits on how much data a task holds in memory. These do not affect results."""

    block_bytes: int = 4 << 20
    stripe_rows: int = 1024
    stripe_shingles: int = 600_000


def link_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    blocking: BlockingSettings = BlockingSettings(),
) -> DataFrame:
    """Add n_shingles, component_id and n_links to every row of ``docs`` (doc_id, text).

    ``component_id`` is the minimum doc_id in the row's connected component, and is null only if all of its
    IDs are null. ``n_links`` counts the other rows linked to this one. Links depend only on text, so
    duplicate rows are linked to each other, but sharing a doc_id does not create a link.
    """
    components = _assign_components(
        _BlockProduct(
            _get_distinct_texts(docs.select("doc_id", "text")), similarity, blocking
        )
    )
    joined = null_safe_join(
        pack_row(docs, digest=digest(null_to_empty("text"))), components, ["digest"]
    )
    new_columns = {
        "n_shingles": zeroifnull("size"),
        "component_id": coalesce("leader.doc_id", "row.doc_id"),
        "n_links": zeroifnull("n_links"),
    }
    return unpack_row(joined, new_columns)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    blocking: BlockingSettings = BlockingSettings(),
) -> DataFrame:
    """Keep the row with the minimum doc_id in each component, sorting nulls last and breaking ties by hash.

    Rows without words are always retained.
    """
    texts = _get_distinct_texts(docs)
    components = _BlockProduct(texts, similarity, blocking).components()
    representatives = (
        texts.join(components, "text_id")
        .groupBy("component")
        .agg(min_by("text_id", _leader_sort_key()).alias("text_id"))
    )
    duplicates = components.join(
        representatives.select("text_id"), "text_id", "left_anti"
    )
    return unpack_row(texts.join(duplicates, "text_id", "left_anti"), {}).union(
        docs.filter(~_has_words())
    )


class _BlockProduct:
    """Blocked matrix product over the output of ``_get_distinct_texts``, limited to blocks that can contain a link."""

    def __init__(
        self,
        texts: DataFrame,
        similarity: SimilaritySettings,
        blocking: BlockingSettings,
    ) -> None:
        self.texts, self.similarity = texts, similarity
        self.prefixes = stored(
            _compute_prefixes(texts, similarity, blocking), "prefixes"
        )
        candidates = _assign_candidate_groups(self.prefixes)
        self._members = candidates.withColumn("group", explode("groups"))
        self._n_stripes = _stripe_count(candidates, blocking).alias("n_stripes")
        self._stripes = self._members.groupBy("group").agg(self._n_stripes)

    def all_links(self) -> DataFrame:
        """Compute every tile and return (source, target, n_links)."""
        n_stripes = col("n_stripes")
        return self._links(
            null_safe_join(self._members, self._stripes, ["group"]),
            _hash_to_stripe(n_stripes),
            index_range(n_stripes),
        )

    def components(self) -> DataFrame:
        """Return (text_id, component) for linked rows, with the same connectivity as ``all_links``.

        The first pass compares each stripe with itself and its group's first stripe, which fully covers groups
        of up to two stripes. In larger groups, a second pass compares rows outside the largest component
        with all rows in the group.
        """
        stripe = _hash_to_stripe(col("n_stripes"))
        n_stripes = col("n_stripes")
        paired_stripes = when(stripe == 0, index_range(n_stripes)).otherwise(
            array(lit(0), stripe)
        )
        initial_components = _find_components(
            self._links(
                null_safe_join(self._members, self._stripes, ["group"]),
                stripe,
                paired_stripes,
            )
        )

        large_group_members = null_safe_join(
            self._members,
            self._stripes.filter(n_stripes > 2).select("group"),
            ["group"],
            "inner",
        )
        members = stored(
            self._with_strays(large_group_members, initial_components), "unsettled-rows"
        )
        if members.isEmpty():
            return initial_components
        is_non_core = col("is_stray")
        n_non_core = col("stray_stripes")
        n_core = col("core_stripes")
        stripe = when(is_non_core, _hash_to_stripe(n_non_core)).otherwise(
            n_non_core + _hash_to_stripe(n_core)
        )
        extra_links = self._links(
            members,
            stripe,
            index_range(when(is_non_core, n_non_core + n_core).otherwise(n_non_core)),
        )
        return _find_components(
            extra_links.select("source", "target").union(initial_components)
        )

    def _with_strays(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Keep groups with rows outside their largest component (the *core*) and count core and non-core stripes."""
        labelled = members.join(components, "text_id", "left").withColumn(
            "component", coalesce("component", "text_id")
        )
        component_sizes = labelled.groupBy("group", "component").count()
        cores = component_sizes.groupBy("group").agg(
            F.max(struct("count", "component"))["component"].alias("core")
        )
        is_non_core = col("component") != col("core")
        flagged = stored(
            null_safe_join(labelled, cores, ["group"]).withColumn(
                "is_stray", is_non_core
            ),
            "sided-rows",
        )
        counts_by_flag = flagged.groupBy("group", "is_stray").agg(self._n_stripes)
        stripe_counts = counts_by_flag.groupBy("group").agg(
            expr("max(n_stripes) FILTER (WHERE is_stray) AS stray_stripes"),
            expr("max(n_stripes) FILTER (WHERE NOT is_stray) AS core_stripes"),
        )
        return null_safe_join(
            flagged, stripe_counts.filter("stray_stripes > 0"), ["group"], "inner"
        )

    def _links(
        self, members: DataFrame, stripe: Column, paired_stripes: Column
    ) -> DataFrame:
        """Multiply the tiles formed by each member's ``stripe`` and ``paired_stripes``. Pairing must be symmetric."""
        member_texts = members.join(
            self.texts.select("text_id", "copies", "row.text"), "text_id"
        )
        tile_rows = member_texts.withColumn("other", explode(paired_stripes)).select(
            "group",
            least(stripe, "other").alias("left_stripe"),
            greatest(stripe, "other").alias("right_stripe"),
            stripe.alias("stripe"),
            F.filter("groups", lambda group: group < col("group")).alias(
                "earlier_groups"
            ),
            *("text_id", "copies", "size", "text"),
        )
        multiply = partial(_multiply_tiles, similarity=self.similarity)
        return stored(
            _deal_out(tile_rows).mapInArrow(
                multiply, "source long, target long, n_links long"
            ),
            "links",
        )


def _has_words() -> Column:
    return null_to_empty("text").rlike(WORD_PATTERN)


def _get_distinct_texts(docs: DataFrame) -> DataFrame:
    """Return (digest, copies, row, n_bytes, text_id) per distinct text with words; ``row`` is the first by doc_id."""
    non_text_columns = [col("row")[name] for name in docs.columns if name != "text"]
    sort_key = struct(
        isnull("row.doc_id"), "row.doc_id", xxhash64(to_json(struct(*non_text_columns)))
    )
    by_digest = pack_row(docs.filter(_has_words()), digest=digest(col("text"))).groupBy(
        "digest"
    )
    texts = by_digest.agg(
        count("*").alias("copies"), min_by("row", sort_key).alias("row")
    )
    texts_with_ids = texts.withColumns(
        {"n_bytes": octet_length("row.text"), "text_id": monotonically_increasing_id()}
    )
    return stored(texts_with_ids, "different-texts")


def _leader_sort_key() -> Column:
    """Return the sort key used to select a component's representative text."""
    return struct(isnull("row.doc_id").alias("is_last"), "row.doc_id", "digest")


def _find_components(links: DataFrame) -> DataFrame:
    return find_connected_components(links).toDF("text_id", "component")


def _assign_components(product: _BlockProduct) -> DataFrame:
    """Return (digest, size, n_links, leader) per text; ``leader`` identifies its component's representative."""
    links = product.all_links()
    degrees = links.groupBy(col("source").alias("text_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    text_stats = product.texts.join(product.prefixes, "text_id").join(
        degrees, "text_id", "left"
    )
    members = text_stats.join(_find_components(links), "text_id", "left").select(
        "digest",
        "size",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component", "text_id").alias("component"),
        _leader_sort_key().alias("order"),
    )
    return null_safe_join(
        members,
        members.groupBy("component").agg(F.min("order").alias("leader")),
        ["component"],
    )


def _compute_prefixes(
    texts: DataFrame, similarity: SimilaritySettings, blocking: BlockingSettings
) -> DataFrame:
    """Return (text_id, size, prefix), where ``prefix`` includes only columns shared with another row.

    Column sums are pre-aggregated by row block, so even the most frequent column shuffles one entry per row block.
    """
    n_blocks = (
        texts.agg(zeroifnull(F.sum("n_bytes"))).first()[0] // blocking.block_bytes + 1
    )
    row_block = pmod(xxhash64("text_id"), n_blocks).alias("row_block")

    def group_by_row_block():
        return texts.select(row_block, "text_id", "row.text").groupBy("row_block")

    def compute_partial_sums(rows: pa.Table) -> pa.Table:
        return _compute_block_sums(
            rows, _columns(similarity.shingles(rows["text"]), n_blocks)
        )

    def select_block_prefixes(rows: pa.Table, global_sums: pa.Table) -> pa.Table:
        return _select_prefixes(
            rows,
            _columns(similarity.shingles(rows["text"]), n_blocks),
            global_sums,
            similarity,
        )

    partial_sums = group_by_row_block().applyInArrow(
        compute_partial_sums, _COLUMN_COUNTS
    )
    global_sums = partial_sums.groupBy("column_block").applyInArrow(
        _sum_shared_columns, _COLUMN_COUNTS
    )
    cogrouped = group_by_row_block().cogroup(global_sums.groupBy("row_block"))
    return cogrouped.applyInArrow(
        select_block_prefixes, "text_id long, size long, prefix array<long>"
    )


def _columns(shingles: RaggedArray, n_blocks: int) -> RaggedArray:
    """Encode each shingle as a column block and a 31-bit index. Hash collisions here only add candidates."""
    high, low = np.divmod(shingles.values, np.uint64(1 << 31))
    return RaggedArray(
        ((high % np.uint64(n_blocks)) << np.uint64(31) | low).view(np.int64),
        shingles.offsets,
    )


def _compute_block_sums(rows: pa.Table, incidence: RaggedArray) -> pa.Table:
    columns, counts = np.unique(incidence.values, return_counts=True)
    block_starts = np.flatnonzero(run_start_mask(columns >> 31))
    by_block = RaggedArray(
        (columns % (1 << 31)).astype(np.int32), np.append(block_starts, len(columns))
    )
    return pa.table(
        {
            "row_block": pa.repeat(rows["row_block"][0], len(block_starts)),
            "column_block": columns[block_starts] >> 31,
            "columns": by_block.lists(),
            "counts": by_block.lists(counts),
        }
    )


def _sum_shared_columns(own_sums: pa.Table) -> pa.Table:
    """Merge partial sums and return, per row block, the global counts of its columns that occur more than once."""
    block_columns = RaggedArray.of_lists(own_sums["columns"])
    _, inverse = np.unique(block_columns.values, return_inverse=True)
    sums = np.bincount(inverse, RaggedArray.of_lists(own_sums["counts"]).values).astype(
        np.int64
    )[inverse]
    shared = RaggedArray(
        block_columns.values[sums > 1],
        lengths_to_offsets(block_columns.count(sums > 1)),
    )
    block_keys = {name: own_sums[name] for name in ("row_block", "column_block")}
    return pa.table(
        {
            **block_keys,
            "columns": shared.lists(),
            "counts": shared.lists(sums[sums > 1]),
        }
    )


def _select_prefixes(
    rows: pa.Table,
    incidence: RaggedArray,
    global_sums: pa.Table,
    similarity: SimilaritySettings,
) -> pa.Table:
    block_columns = RaggedArray.of_lists(global_sums["columns"])
    shared = (
        global_sums["column_block"].to_numpy()[block_columns.rows] << 31
        | block_columns.values
    )
    shared = shared[
        np.lexsort((shared, RaggedArray.of_lists(global_sums["counts"]).values))
    ]
    ranks = pc.index_in(incidence.values, pa.array(shared)).fill_null(-1).to_numpy()
    n_shared = incidence.count(ranks >= 0)
    sorted_ranks = np.sort((incidence.rows << 31 | ranks)[ranks >= 0]) % (1 << 31)
    lengths = np.maximum(
        similarity.prefix_length(incidence.lengths) - (incidence.lengths - n_shared), 0
    )
    prefixes = RaggedArray(
        shared[sorted_ranks[concat_ranges(lengths_to_offsets(n_shared)[:-1], lengths)]],
        lengths_to_offsets(lengths),
    )
    return pa.table(
        {
            "text_id": rows["text_id"],
            "size": incidence.lengths,
            "prefix": prefixes.lists(),
        }
    )


def _assign_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Return (text_id, size, groups) using label propagation. Any grouping of columns preserves all links.

    Each column takes the minimum label of its rows, then each row takes the minimum label of its columns. Two
    iterations group a cluster of near-duplicates without letting chains of weak overlaps merge the whole corpus.
    """
    rows = prefixes.withColumn("label", col("text_id"))
    for _ in range(2):
        entries = rows.select(
            "text_id", "size", "label", explode("prefix").alias("column")
        )
        column_groups = (
            entries.groupBy("column")
            .agg(F.min("label").alias("group"), count("*").alias("n"))
            .filter("n > 1")
        )
        by_text = null_safe_join(entries, column_groups, ["column"], "inner").groupBy(
            "text_id", "size"
        )
        aggregates = collect_list("column").alias("prefix"), collect_set("group").alias(
            "groups"
        )
        rows = stored(
            by_text.agg(F.min("group").alias("label"), *aggregates), "grouped-rows"
        )
    return rows.select("text_id", "size", "groups")


def _stripe_count(rows: DataFrame, blocking: BlockingSettings) -> Column:
    """Return an aggregate expression for the number of stripes needed for a subset of the candidate ``rows``.

    Each stripe must fit in memory. For load balancing, it is also capped at one task's share of the rows,
    unless its group already has a tile for every task.
    """
    n_tasks = get_shuffle_partitions(rows.sparkSession)
    rows_per_task = max(rows.count() / n_tasks, _LEAST_STRIPE_ROWS)
    stripes_for_balance = least(count("*") / rows_per_task, sqrt(lit(2 * n_tasks)))
    required_stripes = greatest(
        count("*") / blocking.stripe_rows,
        F.sum("size") / blocking.stripe_shingles,
        stripes_for_balance,
    )
    return least(ceil(required_stripes), count("*"))


def _hash_to_stripe(n_stripes: Column) -> Column:
    return pmod(xxhash64("group", "text_id"), n_stripes)


def _deal_out(rows: DataFrame) -> DataFrame:
    """Distribute each group's tiles across partitions round-robin. Hash partitioning would cause skew."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    tile_index = expr("right_stripe * (right_stripe + 1) div 2 + left_stripe")
    partition_id = pmod(
        pmod(xxhash64("group"), n_partitions) + tile_index, n_partitions
    ).cast("int")
    return rows.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        *_TILE, "stripe", "text_id"
    )


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Yield each linked row of a tile with its link count and the first row of its component within the tile.

    To avoid double counting, a pair that shares multiple groups is counted only in the first.
    """
    for table in iter_group_chunks(batches, _TILE, "size", _SHINGLES_AT_ONCE):
        shingle_sets = similarity.shingles(table["text"])
        earlier_groups = RaggedArray.of_lists(table["earlier_groups"])
        ids, copies, stripe, *tile_keys = (
            table[name].to_numpy() for name in ("text_id", "copies", "stripe", *_TILE)
        )
        in_left = stripe == tile_keys[1]
        in_right = stripe == tile_keys[2]
        roots = np.arange(len(table))
        n_links = np.zeros(len(table), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(*tile_keys)), len(table)]
        ):
            left_end = start + in_left[start:end].sum()
            right_start = end - in_right[start:end].sum()
            left = shingle_sets.between(start, left_end)
            right = shingle_sets.between(right_start, end)
            min_overlap = similarity.least_overlap(left.lengths[:, None], right.lengths)
            linked = min_overlap <= np.minimum(left.lengths[:, None], right.lengths)
            linked &= np.arange(start, left_end)[:, None] < np.arange(right_start, end)
            if earlier_groups.offsets[start] < earlier_groups.offsets[end]:
                linked &= (
                    compute_intersection_sizes(
                        earlier_groups.between(start, left_end),
                        earlier_groups.between(right_start, end),
                    )
                    == 0
                )
            if not linked.any():
                continue
            linked &= compute_intersection_sizes(left, right) >= min_overlap
            n_links[start:left_end] += linked @ copies[right_start:end]
            n_links[right_start:end] += copies[start:left_end] @ linked
            sources, targets = np.nonzero(linked)
            roots[start:end] = start + label_connected_components(
                end - start, sources, targets + right_start - start
            )
        has_link = n_links > 0
        yield pa.record_batch(
            {
                "source": ids[has_link],
                "target": ids[roots[has_link]],
                "n_links": n_links[has_link],
            }
        )
