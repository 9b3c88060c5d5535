"""An exact Jaccard similarity join on word shingles, implemented as a T-occurrence search.

1. Compute each shingle's document frequency. Shingles unique to one document cannot contribute to
   an overlap, and a document with too many of them cannot match any other.
2. Deduplicate identical shingle sets and partition them into bounded-size shards, co-locating
   similar sets. Each shard is indexed by a task (:mod:`epipanel.llm.divide_skip`).
3. Probe each set against its own shard, and against any shard where its prefix (its rarest
   shingles) overlaps a member's prefix. This prefix filter never misses a similar pair.

Grouping needs only enough edges to connect each component, so it skips pairs that are already
connected. The cost of a near-duplicate cluster is then linear in its size rather than quadratic.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnull,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
)

from epipanel.llm.arrays import (
    binary_array,
    bounded_slices,
    list_array,
    hash_integers,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from epipanel.llm.blocks import (
    BLOCK_ROWS,
    NUMBERS_PER_TASK,
    TextBlocks,
    generate_block_ids,
    get_corpus_counts,
)
from epipanel.llm.components import connected_components, relabel
from epipanel.llm.divide_skip import InvertedIndex
from epipanel.llm.tables import read_table, pack_extra_columns, unpack_extra_columns
from epipanel.llm.texts import Words
from epipanel.llm.workspace import Workspace
from epipanel.operators.skew import salted_join

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
SHARD_SHINGLES = 2**18

_SETS_SCHEMA = "block bigint, node bigint, doc_id bigint, digest binary, size bigint, shared array<bigint>"
_LINKS_SCHEMA = "one bigint, other bigint, intersection_size bigint, union_size bigint"
_SET_OVERHEAD = 64
_SHARDS_PER_TASK = 4
_SHARD_GROUP_SPAN = 16 * NUMBERS_PER_TASK


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with their text indices."""
    words = Words.of(texts)
    offsets = sizes_to_offsets(words.per_text)
    padded = np.insert(words.hashes(), np.repeat(offsets[1:], width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes = hash_integers(
            rolling_hashes + padded[shift:][: len(rolling_hashes)]
        )
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    shingles = rolling_hashes[
        concat_ranges(offsets[:-1] + (width - 1) * np.arange(len(texts)), counts)
    ]
    for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    text_idx = np.repeat(np.arange(len(texts)), counts)
    is_distinct = mark_run_starts(text_idx, shingles)
    return shingles[is_distinct], text_idx[is_distinct]


def _build_set_rows(
    width: int, percent: int, block: int, docs: pa.RecordBatch, answers: pa.Table
) -> list:
    """Build the ``_SETS_SCHEMA`` columns for a block of documents.

    Shared shingles are sorted rarest first, and omitted if there are too few to reach ``percent``.
    """
    shingles, text_idx = _build_shingle_sets(docs["text"], width)
    nodes = block * BLOCK_ROWS + np.arange(len(docs))
    sizes = np.bincount(text_idx, None, len(docs))
    # Empty sets must not match each other, so derive their digests from the unique node ID.
    digests = np.repeat(nodes, 2).reshape(-1, 2).view(np.uint64)
    run_starts = np.flatnonzero(mark_run_starts(text_idx))
    for half, hashes in enumerate((shingles, hash_integers(shingles))):
        digests[sizes > 0, half] = np.add.reduceat(hashes, run_starts)

    doc_freqs = get_corpus_counts(shingles, answers)
    shared_sizes = np.bincount(text_idx[doc_freqs > 1], None, len(docs))
    shared_sizes[100 * shared_sizes < percent * sizes] = 0
    shared_idx = np.flatnonzero((doc_freqs > 1) & (shared_sizes > 0)[text_idx])
    shared = shingles[
        shared_idx[np.lexsort((doc_freqs[shared_idx], text_idx[shared_idx]))]
    ].view(np.int64)
    digest = binary_array(digests, np.full(len(docs), 16))
    block_ids = np.full(len(docs), block)
    return [
        block_ids,
        nodes,
        docs["doc_id"],
        digest,
        sizes,
        list_array(shared, shared_sizes),
    ]


def _assign_shard_ids(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_ids = generate_block_ids()
    for batch in batches:
        for chunk in bounded_slices(batch["size"].to_numpy() + _SET_OVERHEAD, limit):
            yield batch[chunk].append_column(
                "shard", pa.repeat(next(shard_ids), len(batch[chunk]))
            )


def _search_shard(
    percent: int, spanning: bool, members: pa.Table, visitors: pa.Table | None
) -> pa.Table:
    """Find similarity edges between the probe sets in ``visitors`` and a shard's ``members``.

    If ``visitors`` is None, self-join the members. Sets with the same ``label`` are not compared.
    If ``spanning`` is true, each edge merges its two labels.
    """
    # Sort for determinism: a retried task must emit identical edges, not just equivalent ones.
    members = members.sort_by("node")
    member_shingles = members["shared"].combine_chunks()
    index = InvertedIndex(
        member_shingles.flatten().to_numpy(), member_shingles.value_lengths().to_numpy()
    )
    probe_tables = (
        [] if visitors is None else [visitors.sort_by("node").cast(members.schema)]
    )
    sets = pa.concat_tables([members, *probe_tables])
    shared = sets["shared"].combine_chunks()
    num_members = len(members)
    sizes = sets["size"].to_numpy()
    labels = sets["label"].to_numpy().copy()
    tokens = shared.flatten().to_numpy()
    shared_sizes = shared.value_lengths().to_numpy()
    offsets = sizes_to_offsets(shared_sizes)
    edges = []
    eligible = bytearray(num_members)
    is_eligible = np.frombuffer(eligible, bool)
    for query in range(0 if visitors is None else num_members, len(sets)):
        min_overlap = -(
            -percent * (sizes[query] + sizes[:num_members]) // (100 + percent)
        )
        is_eligible[:] = min_overlap <= np.minimum(
            shared_sizes[query], shared_sizes[:num_members]
        )
        is_eligible &= labels[:num_members] != labels[query]
        if visitors is None:
            is_eligible[:query] = False
        if not is_eligible.any():
            continue
        query_tokens = tokens[offsets[query] : offsets[query + 1]]
        for member, overlap in index.occurrences(
            query_tokens, int(min_overlap[is_eligible].min()), eligible
        ):
            if overlap >= min_overlap[member]:
                min_label, max_label = sorted((labels[query], labels[member]))
                edges.append(
                    (
                        min_label,
                        max_label,
                        overlap,
                        sizes[query] + sizes[member] - overlap,
                    )
                )
                if spanning:
                    labels[labels == max_label] = min_label
                    is_eligible &= labels[:num_members] != min_label
    columns = np.array(edges, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["one", "other", "intersection_size", "union_size"])


def _route_probes_to_shards(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each probe's ``node`` and ``home`` with every ``shard`` containing one of its shingles.

    Shard lists are collected per bounded-size shard group, then merged per probe before exploding.
    This emits each route once instead of once per matching shingle.
    """
    shard_groups = postings.groupBy(
        "shingle", expr(f"home div {_SHARD_GROUP_SPAN} AS district")
    )
    shard_lists = shard_groups.agg(sort_array(collect_set("home")).alias("shards"))
    distinct_shards = array_distinct(flatten(collect_set("shards"))).alias("shards")
    routes = (
        probes.join(shard_lists, "shingle")
        .groupBy("node", "home", "district")
        .agg(distinct_shards)
    )
    return routes.select("node", "home", explode("shards").alias("shard"))


class _ShingleJoin:
    """A corpus's sharded shingle sets, each identified by the ``node`` of a representative row."""

    def __init__(self, docs: DataFrame, width: int, percent: int, shard_shingles: int):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity is a positive percentage."
            )
        self._percent = percent
        self._limit = shard_shingles
        self.work = workspace = Workspace(docs.sparkSession)
        self.blocks = TextBlocks(docs, 8 * shard_shingles)
        doc_freqs = self.blocks.count_hashes(
            lambda texts: _build_shingle_sets(texts, width)[0], 6
        )
        sets = self.blocks.visit(
            doc_freqs, partial(_build_set_rows, width, percent), _SETS_SCHEMA
        )
        sets = workspace.store(sets, "sets")
        representatives = workspace.store(
            sets.groupBy("digest").agg(F.min("node").alias("label")), "firsts"
        )
        self.rows = workspace.store(
            salted_join(sets.drop("shared"), representatives, "digest"), "rows"
        )
        self._sets = workspace.store(self._in_shards(sets, representatives), "shards")
        workspace.release(sets, representatives)

    def _in_shards(self, sets: DataFrame, representatives: DataFrame) -> DataFrame:
        candidates = sets.filter(size("shared") > 0)
        num_shards = (candidates.agg(F.sum("size")).first()[0] or 0) // self._limit + 1
        parallelism = self.work.spark.sparkContext.defaultParallelism
        distinct_sets = candidates.join(
            representatives.selectExpr("label AS node"), "node", "left_semi"
        )
        sort_keys = array_min("shared"), col("node")
        return (
            distinct_sets.selectExpr("node", "node AS label", "size", "shared")
            .repartitionByRange(
                max(num_shards // _SHARDS_PER_TASK, min(num_shards, parallelism)),
                *sort_keys,
            )
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_assign_shard_ids, self._limit),
                "node bigint, label bigint, size bigint, shared array<bigint>, shard bigint",
            )
        )

    def _rarest(self) -> DataFrame:
        """Explode each set's prefix: its rarest shingles, one more than a similar set can lack."""
        prefix_length = f"size(shared) - int(({self._percent} * size + 99) div 100) + 1"
        shingle_expr = f"explode(slice(shared, 1, {prefix_length})) AS shingle"
        return self._sets.selectExpr("node", "label", "shard AS home", shingle_expr)

    def _links_at_home(self, spanning: bool) -> DataFrame:
        search = partial(_search_shard, self._percent, spanning)
        return self._sets.groupBy("shard").applyInArrow(
            lambda sets: search(sets, None), _LINKS_SCHEMA
        )

    def _links_abroad(self, routes: DataFrame, spanning: bool) -> DataFrame:
        """Probe each route's ``shard`` with its ``node``, replicating hot shards across tasks."""
        search = partial(_search_shard, self._percent, spanning)
        routes = self.work.store(routes.select("node", "shard").distinct(), "routes")
        num_replicas = ceil(
            F.sum(col("size") + _SET_OVERHEAD) / self._limit / _SHARDS_PER_TASK
        )
        sized_routes = salted_join(routes, self._sets.select("node", "size"), "node")
        replica_counts = self.work.store(
            sized_routes.groupBy("shard").agg(num_replicas.alias("lanes")), "load"
        )

        def group_by_task(sets: DataFrame, salt_expr: str) -> GroupedData:
            columns = (
                "struct(shard, lane) AS task",
                "struct(node, label, size, shared) AS set",
            )
            return (
                sets.withColumn("lane", expr(salt_expr))
                .selectExpr(*columns)
                .groupBy("task")
            )

        def search_replica(members: pa.Table, visitors: pa.Table) -> pa.Table:
            return search(
                *(
                    pa.Table.from_struct_array(table["set"])
                    for table in (members, visitors)
                )
            )

        probes = salted_join(routes, replica_counts, "shard").join(
            self._sets.drop("shard"), "node"
        )
        members = group_by_task(
            self._sets.join(replica_counts, "shard"), "explode(sequence(0, lanes - 1))"
        )
        cogrouped = members.cogroup(group_by_task(probes, "pmod(hash(node), lanes)"))
        return cogrouped.applyInArrow(search_replica, _LINKS_SCHEMA)

    def links(self) -> DataFrame:
        """Return all similarity edges between distinct sets."""
        routes = _route_probes_to_shards(self._rarest(), self._rarest()).filter(
            "shard < home"
        )
        return self._links_at_home(False).union(self._links_abroad(routes, False))

    def connect(self) -> None:
        """Assign the same ``label`` to all ``rows`` in a connected component."""
        # Connect components that span many shards: for each prefix shingle, one representative
        # per shard probes the first shard with that shingle.
        representatives = (
            self._rarest().groupBy("shingle", "home").agg(F.min("node").alias("node"))
        )
        representatives = representatives.withColumn(
            "shard", F.min("home").over(Window.partitionBy("shingle"))
        )
        cross_shard_edges = self._links_abroad(
            representatives.filter("shard < home"), True
        )
        self._merge(self._links_at_home(True).union(cross_shard_edges))

        # In any similar pair that is still disconnected, at least one set is outside the largest
        # component with their common shingle, so only those sets need to probe.
        component_sizes = self._rarest().groupBy("shingle", "label").count()
        largest_label = max_by("label", struct("count", "label")).alias("largest")
        split_shingles = component_sizes.groupBy("shingle").agg(
            largest_label, count("*").alias("groups")
        )
        split_shingles = self.work.store(split_shingles.filter("groups > 1"), "divided")
        prefixes = self.work.store(
            salted_join(self._rarest(), split_shingles, "shingle"), "rarest"
        )
        routes = _route_probes_to_shards(
            prefixes.filter("label != largest"), prefixes
        ).filter("shard != home")
        self._merge(self._links_abroad(routes, True))

    def _merge(self, edges: DataFrame) -> None:
        components = connected_components(edges.select("one", "other"))
        previous_dfs = self.rows, self._sets
        self.rows = self.work.store(relabel(self.rows, "label", components), "rows")
        self._sets = self.work.store(relabel(self._sets, "label", components), "shards")
        self.work.release(*previous_dfs)


def _align_results_to_rows(_: pa.Array, found: pa.Table) -> list:
    return found.sort_by("node").select(["size", "component_id", "is_first"]).columns


def group_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least ``percent``.

    A text's shingle set is its distinct sequences of ``width`` consecutive words, after ASCII
    lowercasing. A shorter text forms a single shingle. A null text or one without words has an
    empty set and matches nothing.

    Returns every row with ``n_shingles``; ``component_id``, the minimum ``doc_id`` in its group;
    and ``is_first``, which is true for exactly one row per group, one with that ID. Existing
    columns with these names are overwritten. Rows are matched on text only, never on a duplicate
    ID, and null IDs sort last. Results do not depend on ``shard_shingles``.
    """
    join = _ShingleJoin(docs, width, percent, shard_shingles)
    join.connect()
    first_node = min_by("node", struct(isnull("doc_id"), "doc_id", "digest", "node"))
    groups = join.rows.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), first_node.alias("first")
    )
    results = salted_join(
        join.rows, join.work.store(groups, "groups"), "label"
    ).selectExpr("block", "node", "size", "component_id", "node = first AS is_first")
    schema = "n_shingles bigint, component_id bigint, is_first boolean"
    return join.blocks.extend(
        join.work.finish(results, "groups"), _align_results_to_rows, schema
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    shard_shingles: int = SHARD_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of shingle sets, as defined in :func:`group_near_duplicates`.

    Documents with identical sets form one equivalence class. Returns two DataFrames: the pairs of
    classes (``one``, ``other``, ``intersection_size``, ``union_size``), and a mapping from each
    row's ``doc_id`` to its ``class_id``.
    """
    join = _ShingleJoin(docs.select("doc_id", "text"), width, percent, shard_shingles)
    return join.links(), join.rows.selectExpr("doc_id", "label AS class_id")


def count_links(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id`` with ``n_links``, the number of other rows similar to it.

    ``class_id`` is the minimum ``doc_id`` with the same shingle set. Exact duplicates are counted
    from their class size without generating pairs, but every pair from :func:`find_similar_pairs`
    is enumerated. Duplicate rows match each other, and a text without words matches nothing.
    """
    join = _ShingleJoin(docs.select("doc_id", "text"), width, percent, shard_shingles)
    workspace = join.work
    class_size = count("*").alias("copies")
    classes = join.rows.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), class_size
    )
    classes = workspace.store(classes, "classes")
    edges = workspace.store(join.links(), "links")
    directed_edges = edges.selectExpr(
        "stack(2, one, other, other, one) AS (label, partner)"
    )
    neighbours = salted_join(
        directed_edges, classes.selectExpr("label AS partner", "copies"), "partner"
    )
    neighbour_counts = neighbours.groupBy("label").agg(F.sum("copies").alias("linked"))
    totals = classes.join(neighbour_counts, "label", "left").selectExpr(
        "label", "class_id", "copies - 1 + coalesce(linked, 0) AS n_links"
    )
    results = salted_join(join.rows, workspace.store(totals, "totals"), "label")
    return workspace.finish(
        results.select("doc_id", "class_id", "n_links"), "link-counts"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the first row of each group from :func:`group_near_duplicates`, columns unchanged."""
    return unpack_extra_columns(
        group_near_duplicates(pack_extra_columns(docs), width, percent).filter(
            "is_first"
        )
    )


def jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
