"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

A corpus does not fit in one tree, so candidate texts are partitioned into tiles of bounded size,
with near-duplicates mostly in the same tile. Every link (similar pair) is found in up to three passes:

1. Self-join each tile. Each connected component within a tile becomes one cluster.
2. Chain the tiles that share a prefix shingle and join each with the next. This connects
   a near-duplicate group across any number of tiles at linear cost.
3. Join the tiles that share a prefix shingle and are still not connected.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays
from caseload.llm.batches import Columns, to_list_array, map_groups
from caseload.llm.count_tree import SimilarSetFinder, ShingleSets
from caseload.llm.parts import PART_BYTES
from caseload.llm.shingle_prefixes import profile_texts
from caseload.operators.broadcasts import broadcast_if_small
from caseload.operators.components import connected_components
from caseload.operators.frames import aggregate
from caseload.operators.ordering import first_per_group, top_n_by_weight
from caseload.operators.skew import (
    SALT_SET_AGGREGATE,
    join_salted,
    with_salt,
    with_group_aggregates,
)
from caseload.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TILE_SHINGLES = 400_000
MAX_CLUSTERS_PER_CHAIN = 100_000

_MAX_HOT_TEXTS = 100_000
# A text's size in a tile covers both its shingles and its count vector.
_TEXT_SIZE_EXPR = "n_shingles + 100"
_CLUSTERS_SCHEMA = (
    "cluster binary, tile long, digests array<binary>, texts array<string>, "
    "prefix array<struct<shingle: long, indexed: boolean>>"
)


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than `shingle_words`
    yields a single shingle; a null text or one without words yields none and never matches. Rows
    are identified by id and text together, so ids may be null or duplicated. Other columns do not
    affect matching. The constructor runs all passes and materializes the results in scratch space.
    `tile_shingles`, `part_bytes` and `line_clusters` limit task size without affecting the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        shingle_words: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        tile_shingles: int = TILE_SHINGLES,
        part_bytes: int = PART_BYTES,
        line_clusters: int = MAX_CLUSTERS_PER_CHAIN,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._docs, self._id_column = docs, id_column
        self._rule = {"width": shingle_words, "percent": percent}
        text = F.coalesce(F.col(text_column), F.lit(""))
        digest = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
        self._row_key = [F.col(id_column).alias("id"), digest.alias("digest")]

        rows = docs.select(*self._row_key, text.alias("text"))
        self._members, input_metrics = materialize_with_metrics(
            rows.selectExpr("id", "digest", "octet_length(text) AS n_bytes"),
            n_bytes="coalesce(sum(n_bytes), 0)",
        )
        texts = _deduplicate_hot_texts(rows, self._members)
        self._profiles, profile_metrics = materialize_with_metrics(
            profile_texts(
                texts, shingle_words, percent, input_metrics["n_bytes"], part_bytes
            ),
            room=f"coalesce(sum(if(text IS NULL, 0, {_TEXT_SIZE_EXPR})), 0)",
        )
        tiled = _assign_tiles(
            self._profiles.filter("text IS NOT NULL"),
            profile_metrics["room"],
            tile_shingles,
        )
        clusters = map_groups(
            tiled, ["tile"], partial(_cluster_tile, **self._rule), _CLUSTERS_SCHEMA
        )
        self._clusters = materialize(clusters, large_rows=True)
        self._components = self._clusters.selectExpr(
            "cluster", "tile", "cluster AS component"
        )
        self._connect_clusters(line_clusters)

    def groups(self) -> DataFrame:
        """Return each input row's id, `n_shingles` and `component_id` (its group's smallest id).

        `text_id`, the smallest id among the text's exact duplicates, identifies it in `pairs`.
        """
        return self._judged_rows().select(
            F.col("id").alias(self._id_column),
            "n_shingles",
            F.expr("if(n_shingles = 0, id, first.id) AS component_id"),
            "text_id",
        )

    def pairs(self) -> DataFrame:
        """Return `text_id`, `other_text_id` and `jaccard` once per similar pair of distinct texts.

        Unlike `groups`, the output is quadratic in the size of a near-duplicate group.
        """
        tiles = aggregate(
            self._components, ["component", "tile"], clusters="collect_list(cluster)"
        )
        tile_pairs = tiles.join(
            tiles.toDF("component", "other_tile", "others"), "component"
        )
        links = self._join_tiles(
            tile_pairs.filter("tile <= other_tile"),
            _find_all_links,
            "a binary, b binary, jaccard double",
        )
        ids = aggregate(self._members, ["digest"], id="min(id)")
        id_pairs = links.join(ids.toDF("a", "id_a"), "a").join(
            ids.toDF("b", "id_b"), "b"
        )
        return id_pairs.selectExpr(
            "array_sort(array(id_a, id_b)) AS ids", "jaccard"
        ).selectExpr("ids[0] AS text_id", "ids[1] AS other_text_id", "jaccard")

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each group."""
        duplicates = self._judged_rows().filter("n_shingles > 0 AND group_rows > 1")
        keep_flags = duplicates.selectExpr(
            "id", "digest", "id <=> first.id AND digest = first.digest AS stays"
        )
        keep_flags = broadcast_if_small(keep_flags.distinct(), "96")
        rows = self._docs.select(F.struct("*").alias("doc"), *self._row_key)
        join_condition = rows.id.eqNullSafe(keep_flags.id) & (
            rows.digest == keep_flags.digest
        )
        singletons = rows.join(keep_flags, join_condition, "left_anti")
        representatives = rows.join(
            keep_flags, join_condition & keep_flags.stays, "left_semi"
        )
        representatives = first_per_group(
            representatives, ["digest"], ["xxhash64(to_json(doc))"]
        )
        return singletons.union(representatives).select("doc.*")

    def _judged_rows(self) -> DataFrame:
        """Return each row's `id` and `digest` with its group's `first` row and row count."""
        members = with_salt(self._members.select("id", "digest"), "id")
        text_components = self._clusters.join(self._components, "cluster").selectExpr(
            "explode(digests) AS digest", "component"
        )
        texts = (
            aggregate(
                members,
                ["digest"],
                **SALT_SET_AGGREGATE,
                text_id="min(id)",
                n_rows="count(*)",
            )
            .join(self._profiles.select("digest", "n_shingles"), "digest")
            .join(text_components, "digest", "left")
            .withColumn("component", F.coalesce("component", "digest"))
        )
        texts = with_group_aggregates(
            materialize(texts),
            ["component"],
            "digest",
            first="min(struct(text_id IS NULL, text_id AS id, digest))",
            group_rows="sum(n_rows)",
        )
        return join_salted(members, texts, ["digest"])

    def _connect_clusters(self, line_clusters: int) -> None:
        """Run passes 2 and 3, merging the linked components after each."""
        shared_shingles = _shingles_across_tiles(self._clusters, line_clusters)
        shared_shingles, n_shared = materialize_with_count(shared_shingles)
        if n_shared:
            self._merge_linked(_pair_adjacent_tiles(shared_shingles))
            self._merge_linked(
                _pair_unconnected_tiles(shared_shingles, self._components)
            )

    def _merge_linked(self, tile_pairs: DataFrame) -> None:
        links = self._join_tiles(tile_pairs, _link_clusters, "a binary, b binary")
        links, n_links = materialize_with_count(links)
        if n_links:
            merged = connected_components(links).toDF("component", "merged")
            self._components = materialize(
                self._components.join(merged, "component", "left").selectExpr(
                    "cluster", "tile", "coalesce(merged, component) AS component"
                )
            )

    def _join_tiles(
        self, tile_pairs: DataFrame, join_fn: Callable, schema: str
    ) -> DataFrame:
        """Apply `join_fn` per (`tile`, `other_tile`) pair, to its `clusters` and `others` only."""
        assignments = tile_pairs.selectExpr(
            "least(tile, other_tile) AS low",
            "greatest(tile, other_tile) AS high",
            "explode(concat(clusters, others)) AS cluster",
        ).distinct()
        assignments = assignments.join(
            self._components.select("cluster", "component"), "cluster"
        )
        pair_clusters = self._clusters.drop("prefix").join(
            broadcast_if_small(assignments, "128"), "cluster"
        )
        return map_groups(
            pair_clusters, ["low", "high"], partial(join_fn, **self._rule), schema
        )


def _deduplicate_hot_texts(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate the most heavily duplicated texts. The rest have too few copies to cause skew."""
    text_stats = aggregate(
        members,
        ["digest"],
        first_id="min(id)",
        n="count(*)",
        n_bytes="sum(n_bytes + 64)",
    )
    hot_texts = top_n_by_weight(
        materialize(text_stats.filter("n > 1")), "n_bytes", _MAX_HOT_TEXTS, "digest"
    )
    return rows.join(
        F.broadcast(hot_texts.select("digest", "first_id")), "digest", "left"
    ).filter("first_id IS NULL OR id = first_id")


def _assign_tiles(
    profiles: DataFrame, total_size: int, tile_capacity: int
) -> DataFrame:
    """Partition texts into tiles by anchor at a 25% load factor, splitting tiles that overflow."""
    n_buckets = max(ceil(4 * total_size / tile_capacity), 1)
    bucketed = profiles.selectExpr(
        "digest", "n_shingles", f"pmod(anchor, {n_buckets}) AS home"
    )
    tiles = with_group_aggregates(
        bucketed, ["home"], "digest", room=f"sum({_TEXT_SIZE_EXPR})"
    ).selectExpr(
        "digest",
        f"home + {n_buckets} * pmod(xxhash64(digest), ceil(room / {tile_capacity:d})) AS tile",
    )
    return profiles.join(broadcast_if_small(tiles), "digest")


def _shingles_across_tiles(clusters: DataFrame, line_clusters: int) -> DataFrame:
    """Return one row per tile for each prefix shingle that spans tiles and is indexed in any.

    Each tile gets a position (`place`) in a chain (`line`). A shingle in more than `line_clusters`
    clusters gets `n_lines` chains, so no task has to sort all the tiles of a huge duplicate group.
    """
    prefixes = clusters.selectExpr(
        "cluster", "tile", "size(digests) AS n_texts", "inline(prefix)"
    )
    n_chains_expr = f"ceil(count(*) / {line_clusters:d})"
    shingle_stats = aggregate(
        prefixes, ["shingle"], n_lines=n_chains_expr, wanted="any(indexed)"
    )
    shingle_tiles = aggregate(
        prefixes,
        ["shingle", "tile"],
        clusters="collect_list(cluster)",
        n_texts="sum(n_texts)",
        indexed="any(indexed)",
    ).join(broadcast_if_small(shingle_stats.filter("n_lines > 1")), "shingle", "left")
    chained = shingle_tiles.fillna({"n_lines": 1}).selectExpr(
        "*", "pmod(xxhash64(tile), n_lines) AS line"
    )

    window = "PARTITION BY shingle, line"
    ordered_window = f"{window} ORDER BY indexed DESC, n_texts DESC, tile"
    single_chain_filter = (
        f"first(indexed) OVER ({ordered_window}) AND count(*) OVER ({window}) > 1"
    )
    return chained.selectExpr(
        "* EXCEPT (wanted)",
        f"row_number() OVER ({ordered_window}) AS place",
        f"coalesce(wanted, {single_chain_filter}) AS wanted",
    ).filter("wanted")


def _pair_adjacent_tiles(shared_shingles: DataFrame) -> DataFrame:
    """Pair consecutive tiles in each shingle's chains, and the heads of consecutive chains."""
    successors = shared_shingles.selectExpr(
        "shingle",
        "if(place = 1, line - 1, line) AS line",
        "greatest(place - 1, 1) AS place",
        "tile AS other_tile",
        "clusters AS others",
    )
    return shared_shingles.filter("indexed").join(
        successors, ["shingle", "line", "place"]
    )


def _pair_unconnected_tiles(
    shared_shingles: DataFrame, components: DataFrame
) -> DataFrame:
    """Pair the tiles that share a shingle, skipping pairs entirely within one component."""
    tile_keys = ["shingle", "n_lines", "line", "place", "tile", "indexed"]
    tile_clusters = shared_shingles.selectExpr(
        *tile_keys, "explode(clusters) AS cluster"
    )
    tiles = aggregate(
        tile_clusters.join(components.select("cluster", "component"), "cluster"),
        tile_keys,
        clusters="collect_list(cluster)",
        commonest="mode(component, true)",
        sole="if(min(component) = max(component), min(component), NULL)",
    )
    tiles = materialize(tiles)
    all_chains = F.expr("explode(sequence(0L, n_lines - 1))")
    main_components = aggregate(
        tiles, ["shingle", "n_lines"], main="min_by(commonest, struct(place, line))"
    )
    main_components = main_components.select(
        "shingle", "main", all_chains.alias("line")
    )
    unconnected = tiles.join(main_components, ["shingle", "line"]).filter(
        "sole IS DISTINCT FROM main"
    )
    other_columns = (
        f"{column} AS other_{column}" for column in ("tile", "indexed", "sole")
    )
    other_tiles = tiles.selectExpr(
        "shingle", "line", "clusters AS others", *other_columns
    )
    tile_pairs = unconnected.withColumn("line", all_chains).join(
        other_tiles, ["shingle", "line"]
    )
    return tile_pairs.filter(
        "tile != other_tile AND (indexed OR other_indexed) AND (sole = other_sole) IS NOT TRUE"
    )


def _cluster_tile(
    key: tuple, texts: pa.Table, width: int, percent: int
) -> Iterator[Columns]:
    texts = texts.sort_by("digest").combine_chunks().to_batches()[0]
    indices = np.arange(len(texts))
    labels = SimilarSetFinder(ShingleSets(texts["text"], width), percent).merged(
        indices, sides=indices
    )
    order = np.argsort(labels, kind="stable")
    texts = texts.take(order)
    offsets = np.append(np.flatnonzero(arrays.run_starts(labels[order])), len(texts))

    # A cluster's prefix is the union of its texts' prefixes, with the `indexed` flags ORed.
    bounds = texts["prefix"].offsets.to_numpy()
    shingles = texts["prefix"].flatten().to_numpy()
    row_ids = arrays.offsets_to_segment_ids(bounds)
    is_indexed = (
        np.arange(len(row_ids)) - bounds[row_ids]
        < texts["n_indexed"].to_numpy()[row_ids]
    )
    cluster_ids = arrays.offsets_to_segment_ids(offsets)[row_ids]
    selected = np.lexsort((~is_indexed, shingles, cluster_ids))
    selected = selected[
        arrays.run_starts(shingles[selected]) | arrays.run_starts(cluster_ids[selected])
    ]
    prefix = pa.StructArray.from_arrays(
        [shingles[selected], is_indexed[selected]], ["shingle", "indexed"]
    )
    yield (
        texts["digest"].take(offsets[:-1]),
        texts["tile"].take(offsets[:-1]),
        to_list_array(texts["digest"], offsets),
        to_list_array(texts["text"], offsets),
        to_list_array(
            prefix, cluster_ids[selected].searchsorted(np.arange(len(offsets)))
        ),
    )


def _build_finder(
    clusters: pa.Table, width: int, percent: int
) -> tuple[SimilarSetFinder, np.ndarray]:
    """Return a finder over the clusters' texts, and each text's row index in `clusters`."""
    texts = clusters["texts"].combine_chunks()
    row_ids = pc.list_parent_indices(texts).to_numpy()
    return SimilarSetFinder(ShingleSets(texts.flatten(), width), percent), row_ids


def _link_clusters(
    key: tuple, clusters: pa.Table, width: int, percent: int
) -> Iterator[Columns]:
    finder, row_ids = _build_finder(clusters, width, percent)
    components = clusters["component"].combine_chunks().dictionary_encode()
    old_labels = components.indices.to_numpy()[row_ids]
    new_labels = finder.merged(old_labels, sides=clusters["tile"].to_numpy()[row_ids])
    edges = np.unique(
        np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
    )
    yield [components.dictionary.take(endpoints) for endpoints in edges]


def _find_all_links(
    key: tuple, clusters: pa.Table, width: int, percent: int
) -> Iterator[Columns]:
    finder, row_ids = _build_finder(clusters, width, percent)
    digests = clusters["digests"].combine_chunks().flatten()
    sides = (
        np.arange(len(row_ids))
        if key[0] == key[1]
        else clusters["tile"].to_numpy()[row_ids]
    )
    for probe, matches, jaccard in finder.links(sides):
        if len(matches):
            yield digests.take(np.full(len(matches), probe)), digests.take(
                matches
            ), jaccard
