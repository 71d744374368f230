"""Exact document self-join on the Jaccard similarity of word shingles.

The `shingle_sets` module deduplicates the corpus into distinct shingle sets. Count-vector R-trees
(`rtree`), distributed across the cluster by `tree_join`, find and verify the similar pairs (links).
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    struct,
    xxhash64,
    zeroifnull,
)

from stayrisk.llm.components import connected_components, with_component_root
from stayrisk.llm.corpus import (
    wrap_rows_in_struct,
    materialize_and_coalesce,
    clean_text,
)
from stayrisk.llm.shingle_sets import compute_set_metadata, find_shared_tokens
from stayrisk.llm.tree_join import TreeJoin
from stayrisk.operators.joins import lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Link two texts when their sets of `width`-word shingles meet the Jaccard `threshold`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words forms a single shingle. A null text, or one without words, has no shingles and no links.
    """

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the document-to-set mapping.

    Links are (`a`, `b`, `jaccard`), with one row per pair of set ids. The mapping is (`doc_id`,
    `n_shingles`, `set_id`), with one row per input row, so duplicates are not expanded into pairs.
    """
    set_metadata = compute_set_metadata(docs, config.width)
    members = set_metadata.select("doc_id", col("size").alias("n_shingles"), "set_id")
    return _find_links(docs, set_metadata, config, all_links=True), members


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its cluster.

    Repeated rows are treated as duplicates. A row with a null id is linked like any other, and has
    a null `component_id` only if every id in its cluster is null.
    """
    return _assign_component_ids(_build_clusters(docs, config))


def cluster_with_link_counts(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the `cluster_near_duplicates` columns plus `n_links`, the count of other similar rows.

    The count includes exact duplicates. Every link between distinct sets is verified, so a large
    cluster of near duplicates takes quadratic time.
    """
    set_metadata = compute_set_metadata(docs, config.width)
    duplicate_counts = (
        set_metadata.where("size > 0").groupBy("set_id").agg(count("*").alias("copies"))
    )
    duplicate_counts = materialize_and_coalesce(duplicate_counts.where("copies > 1"))
    sets = find_shared_tokens(docs, set_metadata, config.width, config.ratio)
    sets = lookup_join(sets, duplicate_counts, ["set_id"], "left").fillna({"copies": 1})
    links = materialize_and_coalesce(
        TreeJoin(config.ratio, all_links=False, counted=True).links(sets)
    )
    link_counts = materialize_and_coalesce(
        links.where("a = b")
        .selectExpr("a AS set_id", "linked")
        .union(duplicate_counts.selectExpr("set_id", "copies - 1"))
        .groupBy("set_id")
        .agg(F.sum("linked").alias("n_links"))
    )
    clusters = with_component_root(
        set_metadata, connected_components(links), "set_id", "class"
    )
    clusters_with_counts = materialize_and_coalesce(
        lookup_join(clusters, link_counts, ["set_id"], "left")
    )
    return _assign_component_ids(
        clusters_with_counts, zeroifnull("n_links").alias("n_links")
    )


def _assign_component_ids(clusters: DataFrame, *extra_columns: Column) -> DataFrame:
    min_doc_ids = materialize_and_coalesce(
        clusters.where("size > 0")
        .groupBy("class")
        .agg(F.min("doc_id").alias("least"), count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    return lookup_join(clusters, min_doc_ids, ["class"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("least", "doc_id").alias("component_id"),
        *extra_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster, preserving all columns.

    Rows without words belong to no cluster and are always kept.
    """

    def build_row_key(doc_id: Column, text_hash: Column) -> Column:
        fields = {
            "no_id": doc_id.isNull(),
            "doc_id": zeroifnull(doc_id),
            "text_hash": text_hash,
        }
        return struct(*(field.alias(name) for name, field in fields.items())).alias(
            "key"
        )

    key_counts = materialize_and_coalesce(
        _build_clusters(docs, config)
        .where("size > 0")
        .groupBy("class", build_row_key(col("doc_id"), col("text_hash")))
        .count()
    )
    canonical_keys = key_counts.groupBy("class").agg(
        F.min("key").alias("keeper"), F.sum("count").alias("n")
    )
    duplicate_keys = materialize_and_coalesce(
        lookup_join(
            key_counts,
            materialize_and_coalesce(canonical_keys.where("n > 1")),
            ["class"],
        )
        .where("key != keeper OR count > 1")
        .select("key", expr("key = keeper").alias("stays_once"))
    )
    rows = wrap_rows_in_struct(
        docs, build_row_key(col("doc_id").cast("long"), xxhash64(clean_text()))
    )
    deduplicated = lookup_join(rows, duplicate_keys, ["key"], "left_anti")
    repeated_canonical_keys = duplicate_keys.where("stays_once")
    if not repeated_canonical_keys.isEmpty():
        canonical_rows = lookup_join(
            rows, repeated_canonical_keys, ["key"], "left_semi"
        ).dropDuplicates(["key"])
        deduplicated = deduplicated.unionByName(canonical_rows)
    return deduplicated.select("row.*")


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    set_metadata = compute_set_metadata(docs, config.width)
    links = _find_links(docs, set_metadata, config, all_links=False)
    return materialize_and_coalesce(
        with_component_root(
            set_metadata, connected_components(links), "set_id", "class"
        )
    )


def _find_links(
    docs: DataFrame, set_metadata: DataFrame, config: SimilarityConfig, all_links: bool
) -> DataFrame:
    sets = find_shared_tokens(docs, set_metadata, config.width, config.ratio)
    return TreeJoin(config.ratio, all_links).links(sets)
