"""Near-duplicate detection using min-max hash LSH, verified by exact Jaccard similarity.

Candidate pairs are never materialized as rows, so a cluster of a million near duplicates costs
about a million comparisons:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each shared LSH bucket is assigned to the *candidate group* of its member with the most bucket
   collisions (the `centre`). This merges a cluster's buckets, so each set is shuffled once or
   twice rather than once per band.
3. Each candidate group is split into tiles of bounded size, each with a copy of the centre. A task
   compares a tile's sets, skips pairs that are already connected, and returns a spanning forest.
4. In groups with multiple tiles, each member outside the largest component is then compared with
   all other members, tile by tile, unless it has too many unique shingles to match any of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.llm.corpus import map_slices, stored, select_texts
from waybill.llm.id_sets import IdSet
from waybill.llm.minmax import band_keys, required_band_count, shingle_sets
from waybill.llm.ragged import RaggedArray
from waybill.operators.components import find_connected_components
from waybill.operators.frames import aggregate, project
from waybill.operators.skew import salted_join

# Fixed overhead added to each member's shingle count, to bound the row count of tiles of tiny sets.
_MEMBER_WEIGHT = 200


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    rows_per_band: int = 8,
    miss_rate: float = 1e-4,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept`.

    Text is ASCII-lowercased and split on ASCII whitespace. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `min_percent`. Each connected component is labeled
    with its minimum id, and that document is kept. `miss_rate` is the probability that two sets
    exactly at the threshold share no band; it drops steeply at higher similarity.

    Returns one row per document. Null, empty and blank texts have no shingles and are never linked.
    Duplicate rows are preserved. Rows with a null id and extra columns are ignored.
    """
    texts = select_texts(documents)
    n_bands = required_band_count(min_percent / 100, rows_per_band, miss_rate)
    hashed_docs = stored(
        _compute_band_keys(texts, shingle_words, n_bands, rows_per_band)
    )
    nonempty_docs = hashed_docs.filter("n_shingles > 0")
    representatives = stored(
        aggregate(
            nonempty_docs,
            ["set_digest", "n_shingles", "buckets"],
            doc_id="min(doc_id)",
            n_copies="count(*)",
        )
    )
    members = _build_candidate_groups(representatives, tile_shingles)
    sets = stored(_compute_shingle_sets(IdSet(members).members(texts), shingle_words))

    parents = find_connected_components(
        stored(_compute_links(_build_intra_block_tiles(members), sets, min_percent))
    )
    multi_block_members = members.filter("n_blocks > 1")
    if not multi_block_members.isEmpty():
        tiles = _build_cross_block_tiles(
            multi_block_members, parents, sets, min_percent, tile_shingles
        )
        parents = find_connected_components(
            stored(_compute_links(tiles, sets, min_percent).union(parents))
        )

    labels = stored(
        _with_component_id(
            representatives.select("doc_id", "set_digest", "n_copies"), parents
        )
    )
    labeled_docs = salted_join(
        nonempty_docs.drop("buckets"),
        labels.drop("doc_id"),
        ["set_digest"],
        sizes="n_copies",
    )
    columns = ["doc_id", "n_shingles"]
    empty_docs = project(
        hashed_docs.filter("n_shingles = 0"), *columns, component_id="doc_id"
    )
    all_docs = labeled_docs.select(*columns, "component_id").union(empty_docs)
    return project(all_docs, "*", kept="doc_id = component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, preserving all columns."""
    groups = near_duplicate_groups(documents, shingle_words, min_percent)
    return IdSet(groups.filter("NOT kept")).others(documents)


def spanning_links(
    sets: RaggedArray, components: np.ndarray, is_probe: np.ndarray, min_percent: int
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over component ids.

    The resulting connectivity is the same as comparing each probe with all later rows. Probe rows
    must come first. Only shingles that occur in multiple rows can contribute to an overlap, which
    often prunes a pair before its sets are intersected.
    """
    _, codes, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    shared = RaggedArray(codes[is_shared], RaggedArray(is_shared, sets.counts).sums())
    in_probe = np.zeros(len(doc_freqs), bool)
    components, links = components.copy(), []
    for probe, probe_shingles in zip(np.flatnonzero(is_probe), shared.rows()):
        min_overlap = -(
            -min_percent * (sets.counts + sets.counts[probe]) // (100 + min_percent)
        )
        passes_size_filter = (
            np.minimum(shared.counts, len(probe_shingles)) >= min_overlap
        )
        is_candidate = passes_size_filter & (components != components[probe])
        is_candidate[:probe] = False
        if is_candidate.any():
            candidates = np.flatnonzero(is_candidate)
            candidate_shingles = shared.take(candidates)
            in_probe[probe_shingles] = True
            overlaps = RaggedArray(
                in_probe[candidate_shingles.values], candidate_shingles.counts
            ).sums()
            in_probe[probe_shingles] = False
            linked = np.unique(
                components[candidates[overlaps >= min_overlap[candidates]]]
            )
            links += [
                (component, int(components[probe])) for component in linked.tolist()
            ]
            components[np.isin(components, linked)] = components[probe]
    return links


def _compute_band_keys(
    texts: DataFrame, shingle_words: int, n_bands: int, rows_per_band: int
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.counts,
            "set_digest": [
                hashlib.blake2b(row, digest_size=16).digest() for row in sets.rows()
            ],
            "buckets": band_keys(sets, n_bands, rows_per_band).to_lists(),
        }

    schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
    return map_slices(texts, hash_batch, schema)


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        hashes, counts = shingle_sets(batch["text"], shingle_words)
        shingles = RaggedArray(hashes.view(np.int64), counts).to_lists()
        return {"doc_id": batch["doc_id"], "shingles": shingles}

    return map_slices(texts, shingle_batch, "doc_id long, shingles array<long>")


def _build_candidate_groups(
    representatives: DataFrame, tile_shingles: int
) -> DataFrame:
    """Return one row per candidate group member: `centre`, `doc_id`, `weight` and `n_blocks`."""
    doc_buckets = project(
        representatives,
        "doc_id",
        weight=f"n_shingles + {_MEMBER_WEIGHT}",
        bucket="explode(buckets)",
    )
    bucket_sizes = stored(
        aggregate(doc_buckets, ["bucket"], size="count(*)").filter("size > 1")
    )
    collisions = salted_join(doc_buckets, bucket_sizes, ["bucket"], sizes="size")
    collision_count = "sum(size) OVER (PARTITION BY doc_id)"
    scored = stored(project(collisions, "* EXCEPT (size)", mates=collision_count))
    centres = stored(
        aggregate(
            scored,
            ["bucket"],
            centre="max(struct(mates, doc_id)).doc_id",
            size="count(*)",
        )
    )
    with_centres = salted_join(scored, centres, ["bucket"], sizes="size")
    members = stored(with_centres.select("centre", "doc_id", "weight").distinct())
    block_counts = stored(
        aggregate(
            members,
            ["centre"],
            size="count(*)",
            n_blocks=_block_count("weight", tile_shingles),
        )
    )
    return salted_join(members, block_counts, ["centre"], sizes="size").drop("size")


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of each group. Each includes the centre, and all rows are probes."""
    blocks = f"if(doc_id = centre, sequence(0, n_blocks - 1), array({_block_index('n_blocks')}))"
    return project(
        members,
        "centre",
        "doc_id",
        component_id="doc_id",
        probe_block="0",
        block=f"explode({blocks})",
        is_probe="true",
    )


def _build_cross_block_tiles(
    members: DataFrame,
    parents: DataFrame,
    sets: DataFrame,
    min_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Build tiles that compare each member outside the largest component with its whole group."""
    candidates = members.join(
        _find_isolated_members(members, sets, min_percent), "doc_id", "left_anti"
    )
    labeled = stored(_with_component_id(candidates.drop("n_blocks"), parents))
    components = aggregate(
        labeled, ["centre", "component_id"], n="count(*)", total="sum(weight)"
    )
    group_stats = aggregate(
        components,
        ["centre"],
        size="sum(n)",
        main="max(struct(total, component_id)).component_id",
        n_blocks=_block_count("total", tile_shingles),
        n_probe_blocks=f"int(ceil((sum(total) - max(total)) / {tile_shingles}))",
    )
    disconnected_groups = stored(group_stats.filter("n_probe_blocks > 0"))
    members_with_stats = salted_join(
        labeled, disconnected_groups, ["centre"], sizes="size"
    )
    columns = ["centre", "doc_id", "component_id"]
    probes = project(
        members_with_stats.filter("component_id != main"),
        *columns,
        probe_block=_block_index("n_probe_blocks"),
        block="explode(sequence(0, n_blocks - 1))",
        is_probe="true",
    )
    targets = project(
        members_with_stats,
        *columns,
        probe_block="explode(sequence(0, n_probe_blocks - 1))",
        block=_block_index("n_blocks"),
        is_probe="false",
    )
    return probes.union(targets)


def _find_isolated_members(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the members that have too many unique shingles to match any other member.

    Pruning them avoids pairwise comparisons between documents that only share a template.
    """
    member_sets = IdSet(members).members(sets)
    exploded = project(
        member_sets, "doc_id", size="size(shingles)", shingle="explode(shingles)"
    )
    doc_freqs = aggregate(
        exploded, ["shingle"], n="count(*)", doc_id="min(doc_id)", size="min(size)"
    )
    unique_counts = aggregate(
        doc_freqs.filter("n = 1"), ["doc_id"], n_own="count(*)", size="min(size)"
    )
    return unique_counts.filter(f"100 * (size - n_own) < {min_percent}L * size").select(
        "doc_id"
    )


def _compute_links(tiles: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        sort_keys = [
            ("is_probe", "descending"),
            ("follows", "ascending"),
            ("doc_id", "ascending"),
        ]
        tile = tile.sort_by(sort_keys)
        links = spanning_links(
            RaggedArray.of_lists(tile["shingles"]),
            tile["component_id"].to_numpy(),
            tile["is_probe"].to_numpy(),
            min_percent,
        )
        nodes, parents = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"node": nodes, "parent": parents})

    with_shingles = project(tiles, "*", follows="doc_id != centre").join(sets, "doc_id")
    by_tile = with_shingles.groupBy("centre", "probe_block", "block")
    return by_tile.applyInArrow(link_tile, "node long, parent long")


def _with_component_id(rows: DataFrame, parents: DataFrame) -> DataFrame:
    joined = rows.join(parents.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return project(joined, *rows.columns, component_id="coalesce(parent, doc_id)")


def _block_count(weight_col: str, tile_shingles: int) -> str:
    return f"int(ceil(sum({weight_col}) / {tile_shingles}))"


def _block_index(n_blocks_col: str) -> str:
    return f"int(pmod(xxhash64(doc_id, centre), {n_blocks_col}))"
