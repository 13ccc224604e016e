"""Cluster near-duplicate documents by word-shingle Jaccard similarity, using T-occurrence search.

Links (pairs that meet the similarity threshold) are found by DivideSkip on inverted lists. An
index of the whole corpus would not fit in a single task, so records are first partitioned into
small indexes. None of these steps can lose a link:

1. Documents with identical shingle sets are deduplicated into one *record*.
2. A record is pruned if it has too many unique shingles to meet the threshold.
3. Prefix filtering: with shingles sorted rarest first, two linked records must share a shingle in
   both of their prefixes. Records with such a shingle are assigned to the same *block*.
4. Each block is split into *tiles* of bounded size, and each tile is indexed and searched. If a
   large block still has several connected components, the records outside the largest one are then
   queried against every tile of the block.

Records that are already connected are not compared again, so a cluster of n near-duplicates costs
about n searches rather than n squared. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.arrays import list_array
from pricewright.llm.components import connected_components
from pricewright.llm.divide_skip import InvertedIndex
from pricewright.llm.documents import (
    broadcast_if_small,
    document_key,
    unique_column_name,
)
from pricewright.llm.tasks import map_partition_rows, map_text_batches
from pricewright.llm.words import WHITESPACE_TO_SPACE_LOWER, Words
from pricewright.workspace import ScratchSpace, materialize

_TILE_KEY = ["block", "index_slice", "query_slice"]
# Large blocks are hash-partitioned into tiles twice with independent seeds, so that a cluster
# spread over several tiles gets connected across them.
_N_PARTITION_PASSES = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets are at least ``percent`` percent similar.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is
    a single shingle; a text with no words has no shingles and is never linked. Each row is compared
    on its own text, even if its id is duplicated. ``tile_records`` and ``tile_shingles`` bound the
    expected size of an index and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    tile_records: int = 64
    tile_shingles: int = 2**20

    def __post_init__(self) -> None:
        if min(self.width, self.tile_records, self.tile_shingles) < 1:
            raise ValueError("sizes must be positive")
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"the similarity lies from 1 to 100 percent, not at {self.percent}"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

        ``component_id`` is the smallest id in the connected component, or null if all of its ids
        are null. ``component_size`` is the component's row count.
        """
        return self._grouped(docs).selectExpr(
            "key.doc_id", "n_shingles", "first.doc_id AS component_id", "component_size"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, breaking ties by smallest text hash."""
        key_col = unique_column_name(docs, "_key")
        row_num_col = unique_column_name(docs, "_copy")
        canonical_keys = (
            self._grouped(docs)
            .filter("key = first")
            .select(F.col("key").alias(key_col))
        )
        numbered = docs.withColumn(key_col, document_key()).withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        return (
            numbered.filter(F.col(row_num_col) == 1)
            .join(canonical_keys, key_col, "left_semi")
            .drop(key_col, row_num_col)
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct shingle sets, and the mapping from documents to sets.

        The first DataFrame has ``low_id`` and ``high_id``, the smallest ids of two linked sets. The
        second has each row's ``doc_id`` and the ``representative_id`` of its set. Unlike the output
        of ``components``, the number of links can be quadratic in the size of a cluster.
        """
        with ScratchSpace(
            docs.sparkSession, "jaccard", release_shuffles=True
        ) as scratch:
            rows, records = self._records(docs, scratch)
            min_ids = scratch.table(
                rows.groupBy("record").agg(F.min("key.doc_id").alias("id"))
            )
            id_pairs = self._linked_pairs(records, scratch).join(
                min_ids.toDF("one", "a"), "one"
            )
            id_pairs = id_pairs.join(min_ids.toDF("other", "b"), "other")
            membership = rows.join(
                min_ids.toDF("record", "representative_id"), "record"
            )
            return (
                materialize(
                    id_pairs.selectExpr(
                        "least(a, b) AS low_id", "greatest(a, b) AS high_id"
                    )
                ),
                materialize(membership.select("key.doc_id", "representative_id")),
            )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it.

        Identical sets are counted without generating pairs. Distinct sets cost as much as in
        ``links``.
        """
        with ScratchSpace(
            docs.sparkSession, "jaccard", release_shuffles=True
        ) as scratch:
            rows, records = self._records(docs, scratch)
            pairs = scratch.table(self._linked_pairs(records, scratch))
            sizes = scratch.table(rows.groupBy("record").count())
            symmetric_pairs = pairs.union(pairs.select("other", "one")).toDF(
                "record", "partner"
            )
            neighbour_sizes = symmetric_pairs.join(
                sizes.toDF("partner", "n_rows"), "partner"
            ).drop("partner")
            partial_counts = neighbour_sizes.unionByName(
                sizes.selectExpr("record", "count - 1 AS n_rows")
            )
            totals = scratch.table(
                partial_counts.groupBy("record").agg(F.sum("n_rows").alias("n_links"))
            )
            return materialize(
                rows.join(totals, "record").select("key.doc_id", "n_links")
            )

    def _linked_pairs(self, records: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the distinct pairs of linked records, with ``one`` less than ``other``."""
        members = self._blocks(records, scratch).withColumns(
            {"root": F.col("record"), "n_asking": F.col("n_slices")}
        )
        tiles = _build_tiles(members, members).filter("index_slice <= query_slice")
        edges = self._search(tiles, records, skip_connected=False)
        pairs = edges.selectExpr(
            "least(node, root) AS one", "greatest(node, root) AS other"
        )
        return pairs.distinct()

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's key and set size, plus its component's ``first`` key and row count."""
        with ScratchSpace(
            docs.sparkSession, "jaccard", release_shuffles=True
        ) as scratch:
            rows, records = self._records(docs, scratch)
            members = _add_component_root(rows, self._connect(records, scratch))
            members = scratch.table(members.drop("record"))
            nulls_last_key = F.struct(F.isnull("key.doc_id"), "key")
            component_stats = members.groupBy("root").agg(
                F.min(nulls_last_key)["key"].alias("first"),
                F.count("*").alias("component_size"),
            )
            return materialize(
                members.join(scratch.table(component_stats), "root").drop("root"),
                "groups",
            )

    def _records(
        self, docs: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return each row's key, set size and ``record``, and the shingles of candidate records."""
        texts = docs.select(document_key().alias("key"), "text")
        # Sample twice the fraction of shingles that a linked record may leave unmatched, which is
        # enough to prune most records that have no link.
        sets = self._sets(texts, hash_share=min(1, 2 * (100 - self.percent) / 100))
        sets = scratch.table(sets.withColumn("row", F.monotonically_increasing_id()))
        first_rows = (
            sets.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("first"))
        )
        rows = scratch.table(
            sets.join(scratch.table(first_rows), "digest", "left").selectExpr(
                "row", "key", "n_shingles", "coalesce(first, row) AS record"
            )
        )
        duplicates = broadcast_if_small(rows.filter("row != record").select("row"))
        records = sets.join(duplicates, "row", "left_anti").withColumnRenamed(
            "row", "record"
        )
        candidates = scratch.table(
            self._possibly_linked(records.filter("n_shingles > 0"))
        )
        return rows.drop("row"), self._shared_shingles(texts, candidates, scratch)

    def _sets(self, texts: DataFrame, hash_share: float = 1) -> DataFrame:
        """Replace ``text`` with its shingle set's size, digest and a hash-range sample of the set."""
        passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
        max_hash = -(2**63) + max(0, int(hash_share * 2**64) - 1)
        return map_text_batches(
            texts,
            partial(_build_shingle_sets, width=self.width, highest=max_hash),
            f"{passthrough_ddl}, n_shingles bigint, digest binary, shingles array<bigint>",
        )

    def _possibly_linked(self, records: DataFrame) -> DataFrame:
        """Prune records whose sample alone has too many unique shingles to meet the threshold."""
        shingle_stats = (
            records.select("record", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("record").alias("record"), F.count("*").alias("n_holders"))
        )
        unique_counts = (
            shingle_stats.filter("n_holders = 1")
            .groupBy("record")
            .agg(F.count("*").alias("n_own"))
        )
        with_counts = records.select("record", "key", "n_shingles").join(
            unique_counts, "record", "left"
        )
        max_overlap = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
        return with_counts.filter(max_overlap >= self._least_overlap()).select(
            "record", "key"
        )

    def _shared_shingles(
        self, texts: DataFrame, candidates: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the records with enough shared shingles, and those shingles sorted rarest first."""
        candidate_texts = texts.join(broadcast_if_small(candidates), "key").select(
            "record", "text"
        )
        sets = scratch.table(self._sets(candidate_texts.distinct()).drop("digest"))
        postings = sets.select(
            "record", "n_shingles", F.explode("shingles").alias("shingle")
        )
        counts = scratch.table(postings.groupBy("shingle").count().filter("count > 1"))
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        shared = (
            postings.join(counts, "shingle")
            .repartition("record")
            .groupBy("record", "n_shingles")
            .agg(rarest_first.alias("shingles"))
        )
        return scratch.table(shared.filter(F.size("shingles") >= self._least_overlap()))

    def _blocks(self, records: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Assign records to blocks by prefix filtering, and compute each block's number of slices.

        Positional filter: the overlap of two records is at most the number of shingles that each
        has left, starting at the first one they share. This gives ``reach``, the largest set size
        a record can match through that shingle. A shingle's block id is the smallest record with it
        in its prefix, so that a cluster needs few blocks.
        """
        n_shared = F.size("shingles")
        prefix = F.slice(
            "shingles", 1, (n_shared - self._least_overlap() + 1).cast("int")
        )
        postings = records.select(
            "record", "n_shingles", n_shared.alias("n_shared"), F.posexplode(prefix)
        ).selectExpr(
            *("record", "n_shingles", "col AS shingle"),
            f"(n_shared - pos) * {100 + self.percent}L div {self.percent} - n_shingles AS reach",
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("record").alias("block"),
            F.max("record").alias("last"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("furthest"),
        )
        filtered_postings = postings.join(
            scratch.table(shingle_stats.filter("last > block")), "shingle"
        ).filter("reach >= smallest AND n_shingles <= furthest")
        members = scratch.table(
            filtered_postings.select("block", "record", "n_shingles").distinct()
        )
        sizes = members.groupBy("block").agg(
            self._n_slices().alias("n_slices"), F.count("*")
        )
        multi_record_blocks = scratch.table(
            sizes.filter(sizes[2] > 1).select("block", "n_slices")
        )
        return members.join(multi_record_blocks, "block")

    def _connect(self, records: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the component root of each record linked to a smaller one, even transitively."""
        members = self._blocks(records, scratch)
        pass_id = F.explode(
            F.sequence(F.lit(1), F.least("n_slices", F.lit(_N_PARTITION_PASSES)))
        )
        tiles = members.withColumn("query_slice", pass_id).select(
            *(
                "block",
                _slice("n_slices", "query_slice").alias("index_slice"),
                "query_slice",
            ),
            *("record", F.col("record").alias("root")),
            *(F.lit(True).alias("is_indexed"), F.lit(True).alias("is_query")),
        )
        roots = connected_components(self._search(tiles, records), scratch)

        large_blocks = scratch.table(
            _add_component_root(members.filter("n_slices > 1"), roots)
        )
        if large_blocks.isEmpty():
            return roots
        missed_edges = scratch.table(
            self._search(self._tiles_for_outsiders(large_blocks, scratch), records)
        )
        return (
            roots
            if missed_edges.isEmpty()
            else connected_components(roots.union(missed_edges), scratch)
        )

    def _tiles_for_outsiders(
        self, members: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Build tiles that query records outside a block's largest component against all slices."""
        sizes = members.groupBy("block", "root").count()
        largest_components = sizes.groupBy("block").agg(
            F.max_by("root", "count").alias("root")
        )
        queries = members.join(
            scratch.table(largest_components), ["block", "root"], "left_anti"
        )
        slice_counts = scratch.table(
            queries.groupBy("block").agg(self._n_slices().alias("n_asking"))
        )
        return _build_tiles(
            members.join(slice_counts, "block"), queries.join(slice_counts, "block")
        )

    def _search(
        self, tiles: DataFrame, records: DataFrame, skip_connected: bool = True
    ) -> DataFrame:
        """Search each tile for links and return them as edges between component roots."""
        rows = tiles.join(records, "record").repartition(*_TILE_KEY)
        sorted_rows = rows.sortWithinPartitions(
            *_TILE_KEY, "is_query", "record"
        ).select(*_TILE_KEY, "is_indexed", "is_query", "root", "n_shingles", "shingles")
        search = partial(
            _search_tiles, percent=self.percent, skip_connected=skip_connected
        )
        return map_partition_rows(sorted_rows, search, "node bigint, root bigint")

    def _least_overlap(self) -> Column:
        return F.expr(f"(n_shingles * {self.percent} + 99) div 100")

    def _n_slices(self) -> Column:
        load_factors = (
            F.count("*") / self.tile_records,
            F.sum("n_shingles") / self.tile_shingles,
        )
        return F.least(F.ceil(F.greatest(*load_factors)), F.count("*"))


def _build_tiles(indexed: DataFrame, queries: DataFrame) -> DataFrame:
    """Pair each of a block's ``n_slices`` index slices with each of its ``n_asking`` query slices."""

    def assign_tiles(
        rows: DataFrame, index_slice: Column, query_slice: Column, is_indexed: bool
    ) -> DataFrame:
        return rows.select(
            *(
                "block",
                index_slice.alias("index_slice"),
                query_slice.alias("query_slice"),
                "record",
                "root",
            ),
            *(
                F.lit(is_indexed).alias("is_indexed"),
                F.lit(not is_indexed).alias("is_query"),
            ),
        )

    index_rows = assign_tiles(
        indexed, _slice("n_slices"), _explode_slice_ids("n_asking"), True
    )
    return index_rows.union(
        assign_tiles(queries, _explode_slice_ids("n_slices"), _slice("n_asking"), False)
    )


def _slice(n_slices_col: str, *seed_cols: str) -> Column:
    return F.pmod(F.xxhash64("block", "record", *seed_cols), F.col(n_slices_col))


def _explode_slice_ids(n_slices_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_slices_col) - 1))


def _add_component_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("record", "root"), "record", "left")
    return joined.withColumn("root", F.coalesce("root", "record"))


def _build_shingle_sets(rows: pa.RecordBatch, width: int, highest: int) -> list:
    words = Words(rows["text"], WHITESPACE_TO_SPACE_LOWER)
    starts, widths = words.shingles(width)
    sizes, digests, samples = [], [], []
    hashes_by_text = np.split(
        words.run_hashes(starts, widths), np.searchsorted(starts, words.first[1:-1])
    )
    for hashes in hashes_by_text:
        hashes.sort()
        distinct = np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        sizes.append(len(distinct))
        digests.append(blake2b(distinct, digest_size=16).digest())
        samples.append(distinct[distinct <= highest])
    shingles = list_array([len(hashes) for hashes in samples], np.concatenate(samples))
    return [*rows.drop_columns("text").columns, sizes, digests, shingles]


def _search_tiles(
    rows: Iterable[tuple], percent: int, skip_connected: bool
) -> Iterator[tuple]:
    """Within each tile, match every query against the indexed records that precede it."""
    for _, tile in groupby(rows, lambda row: row[: len(_TILE_KEY)]):
        *columns, sets = list(zip(*tile))[len(_TILE_KEY) :]
        is_indexed, is_query, initial_roots, sizes = map(np.array, columns)
        if not is_indexed.any() or not is_query[1:].any():
            continue
        n_shared, roots = (
            np.array([len(shingles) for shingles in sets]),
            initial_roots.copy(),
        )
        index = InvertedIndex(sets[: is_indexed.sum()])
        for query in np.flatnonzero(is_query):
            min_overlap = -(-percent * (sizes + sizes[query]) // (100 + percent))
            passes_size_filter = np.minimum(n_shared, n_shared[query]) >= min_overlap
            is_candidate = is_indexed & passes_size_filter & (roots != roots[query])
            is_candidate[query:] = False
            for match in index.search(sets[query], min_overlap, is_candidate):
                low_root, high_root = sorted(roots[[query, match]])
                if skip_connected:
                    roots[roots == high_root] = low_root
                    is_candidate &= roots != low_root
                else:
                    yield high_root, low_root
        yield from {(old, new) for old, new in zip(initial_roots, roots) if old != new}
