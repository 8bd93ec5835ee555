"""Cluster near-duplicate documents using HyperMinHash and locality-sensitive hashing (LSH).

LSH bands generate candidate pairs, sketch estimates filter them, and full shingle sets verify them. Documents with
identical shingle sets are collapsed into one node first. Two steps avoid materializing all pairs in an LSH bucket:

1. Each node is verified against at most three leaders (representative nodes) of its buckets. This takes linear
   time and connects nearly all of a near-duplicate cluster, regardless of its size.
2. Only buckets that still span multiple components are searched exhaustively, in tiles of bounded size, and only
   across components. A node that may match a component is verified against blocks of that component, and a
   heavily probed block is replicated across as many tasks as needed.

As in a hash join, comparisons have a build side and a probe side. The ``guest`` column marks probe rows, ``home``
is a node's block ID, and ``meeting`` is the key of a verification group.

The result is equivalent to verifying every pair that shares a bucket and passes the sketch filter; bucket sizes
are not capped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from skyledger.llm import hyperminhash
from skyledger.llm.arrays import to_list_array, expand_group_indices, run_start_mask
from skyledger.llm.components import connected_components
from skyledger.llm.rows import (
    DOC_KEY,
    key_columns,
    struct_udf,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from skyledger.llm.shuffles import (
    Store,
    intermediate_tables,
    join_totals,
    map_groups,
    materialize,
)
from skyledger.operators.joins import skew_aware_join, hint_sort_merge

_LEADERS = 3
_BLOCK_ROWS = 2048
_PAIRS_AT_ONCE = 2048
_LINKS_PER_BATCH = 10_000
_SKETCH = ["node", "n_shingles", "registers"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``percent``.

    The other two fields limit the work per task. ``tile_nodes`` is the side length of a tile and the number of
    probe nodes per block replica; ``block_shingles`` is the block size in shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_nodes: int = 512
    block_shingles: int = 2**17

    def __post_init__(self):
        if (
            min(self.shingle_words, self.tile_nodes, self.block_shingles) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent between 1 and 100")


def _decode_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(
        -1, hyperminhash.BUCKETS
    )


def _compute_sketches(rule: SimilarityConfig, texts: pa.Array) -> list:
    sets = hyperminhash.shingle_sets(texts, rule.shingle_words)
    return [
        list(map(len, sets)),
        list(map(xxh3_128_digest, sets)),
        list(map(bytes, hyperminhash.sketch(sets))),
    ]


def _compute_shingles(rule: SimilarityConfig, texts: pa.Array) -> list:
    return [list(map(bytes, hyperminhash.shingle_sets(texts, rule.shingle_words)))]


def _compute_band_keys(rule: SimilarityConfig, registers: pa.Array) -> np.ndarray:
    return hyperminhash.band_keys(
        _decode_registers(registers), hyperminhash.choose_band_width(rule.percent / 100)
    )


def _compute_band_key_lists(rule: SimilarityConfig, registers: pa.Array) -> list:
    keys = _compute_band_keys(rule, registers)
    return [to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))]


def _assign_salt(total_col: str, target_size: int, *hash_cols: str) -> Column:
    """Hash each row to one of ``ceil(total_col / target_size)`` salt values."""
    return pmod(xxhash64(*hash_cols), ceil(col(total_col) / target_size))


def _all_salts(total_col: str, target_size: int) -> Column:
    """Return an array of every salt value that ``_assign_salt`` can produce."""
    return sequence(lit(0), ceil(col(total_col) / target_size) - 1)


def _attach_shingles(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add full ``shingles`` sets to the given nodes. They would be too large to store for the whole corpus."""
    texts = docs.select(*key_columns(), text_bytes().alias("data")).dropDuplicates(
        DOC_KEY
    )
    shingles = struct_udf(partial(_compute_shingles, rule), "shingles binary")(
        "data"
    ).shingles
    return texts.join(hint_sort_merge(nodes), DOC_KEY).select(
        *_SKETCH, "buckets", shingles.alias("shingles")
    )


def _find_bucket_collisions(nodes: DataFrame, store: Store) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, with those ``buckets`` and their sizes."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = store(
        members.groupBy("bucket").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    members = join_totals(members, shared_buckets, ["bucket"])
    buckets = members.groupBy("node").agg(
        sort_array(collect_list(struct("bucket", "n_rows"))).alias("buckets")
    )
    return nodes.select("first.doc", "first.variant", *_SKETCH).join(
        hint_sort_merge(store(buckets)), "node"
    )


def _filter_pairs_by_sketch(
    rule: SimilarityConfig, block: pa.RecordBatch, pairs: Iterable[tuple]
) -> Iterator[tuple]:
    """For each batch of row index pairs, yield those that may reach the threshold, with their Jaccard estimates."""
    registers = _decode_registers(block["registers"])
    sizes = block["n_shingles"].to_numpy()
    for left, right in pairs:
        estimates, n_occupied = hyperminhash.estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_candidate = hyperminhash.may_reach_threshold(
            estimates, n_occupied, rule.percent / 100
        )
        yield left[is_candidate], right[is_candidate], estimates[is_candidate]


def _propose_leader_pairs(
    rule: SimilarityConfig, block: pa.RecordBatch
) -> Iterator[list]:
    is_leader = run_start_mask(block["group"].to_numpy())
    nodes = block["node"].to_numpy()
    followers = np.flatnonzero(~is_leader)
    leaders = np.flatnonzero(is_leader)[np.cumsum(is_leader)[followers] - 1]
    for follower, leader, estimates in _filter_pairs_by_sketch(
        rule, block, [(followers, leaders)]
    ):
        yield [nodes[follower], nodes[leader], estimates]


def _search_tiles(rule: SimilarityConfig, block: pa.RecordBatch) -> Iterator[list]:
    """Compare each tile's probe rows with its build rows from larger components, yielding (block ID, node) pairs.

    A pair of nodes that shares multiple buckets is emitted only for the first one.
    """
    tiles, buckets, nodes, block_ids, components, sizes = (
        block[name].to_numpy()
        for name in ("group", "bucket", "node", "home", "component", "component_size")
    )
    keys = _compute_band_keys(rule, block["registers"])
    is_probe = block["guest"].to_numpy(zero_copy_only=False)
    probe_rows = np.flatnonzero(is_probe)
    build_rows = np.flatnonzero(~is_probe)
    build_starts, build_ends = (
        np.searchsorted(tiles[build_rows], tiles[probe_rows], side)
        for side in ("left", "right")
    )
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(build_ends - build_starts) // _PAIRS_AT_ONCE)
    )

    def generate_pairs(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        probe_offset, build_offset = expand_group_indices(
            build_ends[start:end] - build_starts[start:end]
        )
        probe = probe_rows[start + probe_offset]
        build = build_rows[build_starts[start + probe_offset] + build_offset]
        is_larger = (sizes[build] > sizes[probe]) | (sizes[build] == sizes[probe]) & (
            components[build] > components[probe]
        )
        return probe[is_larger], build[is_larger]

    block_probes = set()
    for probe, build, _ in _filter_pairs_by_sketch(
        rule,
        block,
        (
            generate_pairs(*bounds)
            for bounds in pairwise([*batch_starts, len(probe_rows)])
        ),
    ):
        is_first_bucket = (
            keys[probe, (keys[probe] == keys[build]).argmax(axis=1)] == buckets[probe]
        )
        block_probes.update(
            zip(
                block_ids[build[is_first_bucket]].tolist(),
                nodes[probe[is_first_bucket]].tolist(),
            )
        )
    if block_probes:
        yield list(zip(*block_probes))


def _find_links_in_block(
    percent: int, members: Iterable[tuple]
) -> Iterator[tuple[int, int]]:
    """Buffer a block's build rows, then stream its probe rows and link each to the first similar build node.

    Build rows must precede probe rows in ``members``.
    """
    build_nodes, build_sets, vocabulary = [], [], None
    for _, is_probe, node, shingle_bytes in members:
        shingles = np.frombuffer(shingle_bytes, np.uint64)
        if not is_probe:
            build_nodes.append(node)
            build_sets.append(shingles)
            continue
        if vocabulary is None:
            vocabulary, shingle_ids = np.unique(
                np.concatenate(build_sets), return_inverse=True
            )
            sizes = np.array(list(map(len, build_sets)))
        positions = np.searchsorted(vocabulary[:-1], shingles)
        in_probe = np.zeros(len(vocabulary), np.int32)
        in_probe[positions[vocabulary[positions] == shingles]] = 1
        n_shared = np.add.reduceat(
            in_probe[shingle_ids], np.cumsum(sizes) - sizes, dtype=np.int64
        )
        is_similar = 100 * n_shared >= percent * (sizes + len(shingles) - n_shared)
        if is_similar.any():
            yield node, build_nodes[is_similar.argmax()]


def _verify_links(
    assignments: DataFrame, candidates: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the links verified by exact Jaccard similarity on full shingle sets.

    The materialized ``assignments`` place each ``node`` in a verification group (``meeting``), on the build or probe
    (``guest``) side. A group's build nodes are already connected, so one link to any of them is sufficient.
    """

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        links = (
            link
            for _, members in groupby(rows, itemgetter(0))
            for link in _find_links_in_block(rule.percent, members)
        )
        while link_batch := [link for _, link in zip(range(_LINKS_PER_BATCH), links)]:
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), ["node", "parent"]
            )

    joined = skew_aware_join(
        assignments, candidates.select("node", "shingles"), ["node"]
    )
    joined = joined.select("meeting", "guest", "node", "shingles").repartition(
        "meeting"
    )
    return joined.sortWithinPartitions("meeting", "guest", "node").mapInArrow(
        verify_partition, "node long, parent long"
    )


def _assign_leader_groups(candidates: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Group each node with its most similar bucket leaders for verification (step 1).

    Large buckets are salted into subgroups with one leader each. The salting differs between bands.
    """
    members = candidates.select(*_SKETCH, inline("buckets"))
    salted_key = xxhash64(
        "bucket", _assign_salt("n_rows", rule.tile_nodes, "bucket", "node")
    ).alias("group")
    schema = "follower long, leader long, estimate double"
    leader_pairs = map_groups(
        members.select(salted_key, *_SKETCH),
        partial(_propose_leader_pairs, rule),
        schema,
        _BLOCK_ROWS,
        "node",
    )
    leader_rank = dense_rank().over(
        Window.partitionBy("follower").orderBy(desc("estimate"), "leader")
    )
    return (
        leader_pairs.withColumn("place", leader_rank)
        .where(col("place") <= _LEADERS)
        .select("follower", explode(array("follower", "leader")).alias("node"))
        .distinct()
        .selectExpr("follower AS meeting", "node != follower AS guest", "node")
    )


def _assign_components_and_blocks(
    candidates: DataFrame, forest: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Return each candidate's ``component``, component size and block ID within that component (``home``)."""
    members = candidates.select("node", "n_shingles").join(
        hint_sort_merge(forest), "node", "left"
    )
    members = store(
        members.select(
            "node", "n_shingles", coalesce("parent", "node").alias("component")
        )
    )
    totals = members.groupBy("component").agg(
        count("*").alias("n_rows"), F.sum("n_shingles").alias("weight")
    )
    block_id = xxhash64(
        "component", _assign_salt("weight", rule.block_shingles, "node")
    )
    members = join_totals(members, store(totals), ["component"])
    return members.select(
        "node",
        "component",
        col("n_rows").alias("component_size"),
        block_id.alias("home"),
    )


def _find_remaining_probes(
    clustered: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Find the blocks of other components that each node must still be verified against (step 2).

    Every bucket member is on the build side; those outside the bucket's largest component are also on the probe side.
    """
    node_cols = [*_SKETCH, "component", "component_size", "home"]
    members = clustered.select(*node_cols, explode("buckets.bucket").alias("bucket"))
    largest_component = F.max(struct("component_size", "component", "count"))
    bucket_stats = (
        members.groupBy("bucket", "component_size", "component")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("n_rows"), largest_component.alias("largest"))
        .selectExpr(
            "bucket",
            "n_rows",
            "largest.component AS largest",
            "n_rows - largest.count AS n_guests",
        )
    )
    members = join_totals(
        members, store(bucket_stats.where("n_guests > 0")), ["bucket"]
    )

    def assign_tiles(is_probe: bool) -> Column:
        count_col, other_count_col = (
            ("n_guests", "n_rows") if is_probe else ("n_rows", "n_guests")
        )
        salt = _assign_salt(count_col, rule.tile_nodes, "node")

        def make_assignment(other_salt: Column) -> Column:
            tile_id = xxhash64(
                "bucket", *((salt, other_salt) if is_probe else (other_salt, salt))
            )
            return struct(tile_id.alias("group"), lit(is_probe).alias("guest"))

        return transform(_all_salts(other_count_col, rule.tile_nodes), make_assignment)

    assignments = when(
        col("component") == col("largest"), assign_tiles(False)
    ).otherwise(concat(assign_tiles(False), assign_tiles(True)))
    tile_members = members.select(*node_cols, "bucket", inline(assignments))
    return map_groups(
        tile_members, partial(_search_tiles, rule), "home long, node long", _BLOCK_ROWS
    ).distinct()


def _assign_block_groups(
    node_blocks: DataFrame,
    block_probes: DataFrame,
    rule: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Salt the materialized ``block_probes`` into verification groups and replicate the block's nodes to each.

    A block with no probes produces no groups.
    """
    probe_counts = store(block_probes.groupBy("home").agg(count("*").alias("n_rows")))
    probe_side = join_totals(block_probes, probe_counts, ["home"]).withColumns(
        {"guest": lit(True), "part": _assign_salt("n_rows", rule.tile_nodes, "node")}
    )
    build_side = node_blocks.join(hint_sort_merge(probe_counts), "home").withColumns(
        {"guest": lit(False), "part": explode(_all_salts("n_rows", rule.tile_nodes))}
    )
    return build_side.unionByName(probe_side).select(
        xxhash64("home", "part").alias("meeting"), "guest", "node"
    )


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Link near-duplicate nodes and return their ``connected_components``."""
    candidates = store(
        _attach_shingles(docs, _find_bucket_collisions(nodes, store), rule)
    )
    assignments = store(_assign_leader_groups(candidates, rule))
    forest = connected_components(
        store(_verify_links(assignments, candidates, rule)), store
    )
    node_blocks = hint_sort_merge(
        _assign_components_and_blocks(candidates, forest, rule, store)
    )
    clustered = store(candidates.drop("shingles").join(node_blocks, "node"))
    block_probes = store(_find_remaining_probes(clustered, rule, store))
    assignments = store(
        _assign_block_groups(
            clustered.select("home", "node"), block_probes, rule, store
        )
    )
    return connected_components(
        forest.unionByName(store(_verify_links(assignments, candidates, rule))), store
    )


def _assign_duplicate_classes(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Materialize each input row's key, ``n_shingles`` and the ``earliest`` document in its cluster."""
    sketch_udf = struct_udf(
        partial(_compute_sketches, rule),
        "n_shingles long, digest binary, registers binary",
    )
    band_keys = struct_udf(partial(_compute_band_key_lists, rule), "keys array<long>")(
        "registers"
    ).keys
    doc_ref = struct(*DOC_KEY, "doc_id")
    with intermediate_tables(docs.sparkSession) as store:
        sketches = docs.select(
            "doc_id", *key_columns(), sketch_udf(text_bytes()).alias("set")
        )
        sketches = store(sketches.select("doc_id", *DOC_KEY, "set.*"))
        nodes = store(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min(doc_ref).alias("first"), count("*").alias("n_copies"))
            .sortWithinPartitions("digest")
            .withColumns({"bands": band_keys, "node": monotonically_increasing_id()})
        )
        forest = _cluster_nodes(docs, nodes, rule, store)
        members = nodes.join(hint_sort_merge(forest), "node", "left")
        members = store(
            members.select(
                "digest",
                "first",
                "n_copies",
                coalesce("parent", "node").alias("component"),
            )
        )
        clusters = members.groupBy("component").agg(
            F.sum("n_copies").alias("n_rows"), F.min("first").alias("earliest")
        )
        duplicates = join_totals(
            members, store(clusters.where("n_rows > 1")), ["component"]
        )
        duplicates = store(
            duplicates.selectExpr("digest", "earliest", "n_copies AS n_rows")
        )
        clustered_docs = join_totals(
            sketches.drop("registers"), duplicates, ["digest"], "left"
        )
        return materialize(
            clustered_docs.withColumn("earliest", coalesce("earliest", doc_ref)).drop(
                "digest"
            )
        )


def _is_earliest() -> Column:
    return (col("earliest.doc") == col("doc")) & (
        col("earliest.variant") == col("variant")
    )


def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_shingles``, ``component_id`` (its cluster's minimum ID) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. Null, empty or blank text has no shingles and matches
    nothing. Exactly one document per cluster is kept, even when IDs tie; a cluster whose IDs are all null has a
    null ``component_id``. Duplicate rows get identical results, other columns are dropped, and empty input produces
    no rows.
    """
    component_id = col("earliest.doc_id").alias("component_id")
    return _assign_duplicate_classes(docs, rule).select(
        "doc_id", "n_shingles", component_id, _is_earliest().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` keeps, with all input columns. Duplicate rows appear once."""
    canonical_docs = _assign_duplicate_classes(docs, rule).where(_is_earliest())
    return unwrap_rows(
        wrap_rows(docs, *key_columns())
        .dropDuplicates(DOC_KEY)
        .join(hint_sort_merge(canonical_docs), DOC_KEY, "left_semi")
    )
