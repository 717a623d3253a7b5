"""Exact self-join of documents on the Jaccard similarity of their word shingles, implemented as a metric-space join.

1. Deduplicate identical shingle sets and prune sets that provably cannot match any other.
2. Recursively partition the remaining sets into Voronoi regions around pivots, replicating boundary sets based on the
   triangle inequality (:mod:`farehouse.llm.metric_regions`).
3. Within each task, keep partitioning the same way and compare the sets in the leaf regions exactly
   (:mod:`farehouse.llm.voronoi`). Tasks emit counts and a spanning forest instead of pairs.

The cost of counting matches grows with their number. Near-duplicate removal only needs the connected components, so it
skips pairs that are already connected through a pivot.

A document's shingle set is its distinct word n-grams, tokenized on ASCII whitespace with A-Z lowercased; a text with
fewer than n words is a single shingle. Shingles are compared by 64-bit hash. Null or blank text produces an empty set
and matches nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from farehouse.llm.execution import (
    sliced_udf,
    small_arrow_batches,
    stage,
    make_struct_array,
)
from farehouse.llm.metric_regions import region_tiles, get_shingle_sets
from farehouse.llm.set_parts import SIGNATURES_SCHEMA, compute_partition_signatures
from farehouse.llm.tables import (
    select_id_and_text,
    filter_by_row_keys,
    read_documents,
    row_key,
)
from farehouse.llm.voronoi import union_components, find_region_edges
from farehouse.llm.words import hash_shingles
from farehouse.operators.components import connected_components
from farehouse.operators.lookup import lookup_join
from farehouse.sources.workspace import delete_materialized

SHINGLE_WORDS = 5
DEFAULT_THRESHOLD = 0.8

# Maximum total shingles across the resident sets of one task's region. Each set also adds a fixed overhead.
REGION_SHINGLES = 2**20
_SET_OVERHEAD = 128

_FOREST_SCHEMA = "node bigint, root bigint, partners bigint"

EdgeBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _compute_set_metadata(
    docs_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, 128-bit ``set_id``, ``n_shingles`` and signatures (``cuts``)."""

    def compute_metadata(texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(texts, shingle_words).distinct()
        set_ids = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        return make_struct_array(
            set_id=set_ids,
            n_shingles=shingle_sets.sizes,
            cuts=compute_partition_signatures(shingle_sets, threshold),
        )

    metadata_col = sliced_udf(
        compute_metadata,
        f"set_id binary, n_shingles bigint, cuts {SIGNATURES_SCHEMA}",
        "text",
    )
    return docs_df.select("doc_id", row_key(), metadata_col.alias("set")).select(
        "doc_id", "row_key", "set.*"
    )


def _find_candidate_sets(metadata_df: DataFrame) -> DataFrame:
    """Return ``set_id``, ``copies`` and one ``row_key`` for each set with at most ``spare`` unshared signatures."""
    signatures_df = metadata_df.select("set_id", "row_key", inline("cuts"))
    signatures_df = signatures_df.withColumn("cut", xxhash64("set_id", size("parts")))
    owners = signatures_df.select("cut", explode("parts").alias("part")).groupBy("part")
    owners = owners.agg(F.min("cut").alias("cut"), F.max("cut").alias("last_cut"))
    unshared_counts_df = (
        owners.where(col("cut") == col("last_cut")).groupBy("cut").count()
    )
    return (
        signatures_df.groupBy("set_id", "cut", "spare")
        .agg(F.min("row_key").alias("row_key"), count("*").alias("copies"))
        .join(unshared_counts_df, "cut", "left")
        .where(coalesce("count", lit(0)) <= col("spare"))
        .select("set_id", "row_key", "copies")
        .distinct()
    )


def _materialize_rows_and_sets(
    docs_df: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Materialize two tables: all rows with their ``set_id``, and the candidate sets with their shingles."""

    def encode_sets(texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(texts, shingle_words).distinct()
        return make_struct_array(
            shingles=shingle_sets.to_binary(),
            weight=shingle_sets.sizes + _SET_OVERHEAD,
            cuts=compute_partition_signatures(shingle_sets, threshold),
        )

    docs_df = select_id_and_text(docs_df)
    with small_arrow_batches(docs_df.sparkSession):
        metadata_df = stage(
            _compute_set_metadata(docs_df, shingle_words, threshold), "described"
        )
    rows_df = stage(metadata_df.drop("cuts"), "rows")
    candidates_df = stage(_find_candidate_sets(metadata_df), "linkable")
    delete_materialized(metadata_df)
    texts_df = lookup_join(
        docs_df.select(row_key(), "text"), candidates_df, ["row_key"]
    ).distinct()
    sets_df = texts_df.withColumn(
        "set",
        sliced_udf(
            encode_sets,
            f"shingles binary, weight bigint, cuts {SIGNATURES_SCHEMA}",
            "text",
        ),
    )
    # After distinct(), a partition has the same rows on every task attempt, so the IDs are unique once materialized.
    sets_df = sets_df.select(
        monotonically_increasing_id().alias("node"), "set_id", "copies", "set.*"
    )
    with small_arrow_batches(docs_df.sparkSession):
        sets_df = stage(sets_df, "sets")
    delete_materialized(candidates_df)
    return rows_df, sets_df


def _join_regions(
    sets_df: DataFrame,
    tiles_df: DataFrame,
    threshold: Fraction,
    process_edges: Callable[[pa.Table, EdgeBatches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``process_edges`` to each tile's rows (sorted by node) and their edges, and materialize the result."""

    def join_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("node")
        resident_indices, visitor_indices = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("resident", "visitor")
        )
        yield from process_edges(
            tile,
            find_region_edges(
                get_shingle_sets(tile), resident_indices, visitor_indices, threshold
            ),
        )

    tiles_df = tiles_df.dropna(subset="tile").join(
        sets_df.select("node", "copies", "shingles"), "node"
    )
    return stage(
        tiles_df.groupBy("region", "tile").applyInArrow(join_tile, schema), "links"
    )


def _build_spanning_forest(
    tile: pa.Table, links: EdgeBatches
) -> Iterator[pa.RecordBatch]:
    """Yield each connected node with its component ``root`` and matching document count, both local to the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for resident_indices, visitor_indices, _ in links:
        np.add.at(match_counts, resident_indices, copies[visitor_indices])
        union_components(roots, resident_indices, visitor_indices)
    forest = pa.record_batch(
        {"node": nodes, "root": nodes[roots], "partners": match_counts}
    )
    yield forest.filter((nodes != nodes[roots]) | (match_counts > 0))


def _assign_components(
    docs_df: DataFrame,
    shingle_words: int,
    threshold: float,
    capacity: int,
    classes_only: bool = False,
) -> DataFrame:
    """Return the columns of :func:`find_similarity_components`, plus ``row_key`` and ``first_row``.

    ``first_row`` is the row key of the component's canonical row. With ``classes_only``, ``n_links`` only indicates
    whether a row has any match.
    """
    rows_df, sets_df = _materialize_rows_and_sets(
        docs_df, shingle_words, _to_fraction(threshold)
    )
    tiles_df = region_tiles(sets_df, _to_fraction(threshold), capacity, classes_only)
    forest_df = tile_forests_df = _join_regions(
        sets_df,
        tiles_df,
        _to_fraction(threshold),
        _build_spanning_forest,
        _FOREST_SCHEMA,
    )
    if classes_only:
        anchored_df = tiles_df.dropna(subset="anchor")
        forest_df = tile_forests_df.union(
            anchored_df.select(explode(array("node", "anchor")), "anchor", lit(1))
        )
    edges_df = (
        forest_df.where(col("node") != col("root"))
        .select("node", "root")
        .toDF("source", "target")
    )
    matched_sets_df = (
        forest_df.groupBy("node")
        .agg(F.sum("partners").alias("partners"))
        .join(connected_components(edges_df), "node")
        .join(sets_df.select("node", "set_id"), "node")
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    set_stats_df = (
        rows_df.where(col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
        .join(matched_sets_df, "set_id", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
    )
    set_stats_df = stage(set_stats_df.where(col("n_links") > 0), "grouped")
    delete_materialized(sets_df, tiles_df, tile_forests_df)
    canonical_df = (
        set_stats_df.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("first_of_class"))
    )
    components_df = lookup_join(set_stats_df, canonical_df, ["component"], "left")
    components_df = components_df.select(
        "set_id", "n_links", coalesce("first_of_class", "first").alias("first")
    )
    canonical_row = coalesce("first", sort_key)
    return lookup_join(rows_df, components_df, ["set_id"], "left").select(
        "doc_id",
        "n_shingles",
        canonical_row["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "row_key",
        canonical_row["row_key"].alias("first_row"),
    )


def find_similarity_components(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_THRESHOLD,
    capacity: int = REGION_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Two rows match if the Jaccard similarity of their shingle sets is at least ``threshold``. ``n_links`` counts a
    row's matches, including identical sets and duplicate rows. ``component_id`` is the minimum ID in the row's
    connected component, including its own, and is null only if every ID in the component is null.
    """
    return _assign_components(docs_df, shingle_words, threshold, capacity).drop(
        "row_key", "first_row"
    )


def find_similar_pairs(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_THRESHOLD,
    capacity: int = REGION_SHINGLES,
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` for each matching pair of distinct shingle sets.

    Each set is identified by its minimum document ID. A large cluster of near-duplicates produces a very large number
    of pairs; :func:`find_similarity_components` avoids materializing them.
    """

    def emit_pairs(tile: pa.Table, links: EdgeBatches) -> Iterator[pa.RecordBatch]:
        nodes = tile["node"].to_numpy()
        for resident_indices, visitor_indices, similarities in links:
            batch = pa.record_batch(
                {
                    "one": nodes[resident_indices],
                    "other": nodes[visitor_indices],
                    "similarity": similarities,
                }
            )
            yield batch.filter(resident_indices < visitor_indices)

    rows_df, sets_df = _materialize_rows_and_sets(
        docs_df, shingle_words, _to_fraction(threshold)
    )
    tiles_df = region_tiles(sets_df, _to_fraction(threshold), capacity)
    node_pairs_df = _join_regions(
        sets_df,
        tiles_df,
        _to_fraction(threshold),
        emit_pairs,
        "one bigint, other bigint, similarity double",
    )
    doc_ids_df = sets_df.join(
        rows_df.groupBy("set_id").agg(F.min("doc_id").alias("name")), "set_id"
    ).select("node", "name")
    doc_pairs_df = node_pairs_df.join(doc_ids_df.toDF("one", "one_id"), "one").join(
        doc_ids_df.toDF("other", "other_id"), "other"
    )
    sorted_ids = array_sort(array("one_id", "other_id"))
    return doc_pairs_df.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "similarity"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_THRESHOLD,
    capacity: int = REGION_SHINGLES,
) -> DataFrame:
    """Keep the row with the minimum ID in each component (see :func:`find_similarity_components`).

    All columns are preserved. Blank texts match nothing and are all kept, except that rows with the same ID and text
    are always deduplicated.
    """
    components_df = _assign_components(
        docs_df, shingle_words, threshold, capacity, classes_only=True
    )
    key_counts_df = components_df.groupBy("row_key", "first_row").count()
    is_canonical = col("row_key") == col("first_row")
    is_duplicated = col("count") > 1
    unique_df = filter_by_row_keys(
        docs_df, key_counts_df.where(~is_canonical | is_duplicated), "left_anti"
    )
    duplicates_df = filter_by_row_keys(
        docs_df, key_counts_df.where(is_canonical & is_duplicated), "left_semi"
    )
    return unique_df.union(
        duplicates_df.groupBy(row_key())
        .agg(first(struct(duplicates_df["*"])).alias("row"))
        .select("row.*")
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents into connected components using three-word shingles and a Jaccard threshold of 0.9."""
    return find_similarity_components(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
