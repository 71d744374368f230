"""Distributed R-tree similarity self-join of weighted sets.

A single tree over the whole corpus would prune too little, so the sets are partitioned in a way
that preserves every link (pair of similar sets):

1. Similar sets share one of their rarest tokens (prefix filtering). Sets connected in that way form
   a *region*, and no link crosses regions.
2. A region that fits in a *page* is joined by one task. For a larger region, the upper level of the
   tree is a table of *branches* with their bounding boxes, which Spark joins and prunes with the
   same bound as the tasks use. Each task then joins one page of a branch with one page of another.
3. When only connected components are needed, the sets of a large region are first joined with a few
   centre sets. A large cluster of near-duplicates thereby becomes one branch, which needs no
   further internal comparisons.

Work is linear in the corpus size, except for sets of one region that are neither connected nor
pruned by their bounding boxes: those are compared page by page, in parallel. To find or count all
links, connected sets are compared in that way too.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from stayrisk.llm.components import connected_components, with_component_root
from stayrisk.llm.corpus import materialize_and_coalesce
from stayrisk.llm.ragged import Batches, find_run_starts
from stayrisk.llm.rtree import RTree, WeightedSets, meets_jaccard_threshold
from stayrisk.operators.joins import lookup_join
from stayrisk.runtime import get_shuffle_partitions

# Page size in tokens. Each set costs at least SET_TOKENS, to account for its R-tree point.
PAGE_TOKENS = 250_000
SET_TOKENS = 128

# Set sizes within a branch of unconnected sets differ by at most this factor.
BAND_RATIO = 1.15

LINKS = "a bigint, b bigint, jaccard double"
COUNTED_LINKS = f"{LINKS}, linked bigint"


def _estimate_set_cost() -> Column:
    return greatest(size("tokens"), lit(SET_TOKENS))


@dataclass(frozen=True)
class TreeJoin:
    """Finds all links between sets, or just enough of them to give the same connected components.

    If `counted`, sets must have a `copies` count, and all links are verified even if only some are
    returned. Counts are partially aggregated per tile and emitted as extra self-link rows. Summing
    `linked` over a set's self-links gives the total copies of all other sets similar to it.
    """

    threshold: Fraction
    all_links: bool
    counted: bool = False

    def links(self, sets: DataFrame) -> DataFrame:
        """Return the `LINKS` among the sets produced by `shingle_sets.find_shared_tokens`."""
        centres = self._centres(sets)
        regions = connected_components(centres.selectExpr("set_id AS a", "centre AS b"))
        sets = with_component_root(sets, regions, "set_id", "region")
        costs = sets.groupBy("region").agg(F.sum(_estimate_set_cost()).alias("cost"))
        large_regions = materialize_and_coalesce(
            costs.where(col("cost") > PAGE_TOKENS).select("region")
        )

        small_region_sets = lookup_join(sets, large_regions, ["region"], "left_anti")
        links = self._join_tiles(
            small_region_sets.withColumn("side", lit("both")), ["region"]
        )
        if large_regions.isEmpty():
            return links
        sets = lookup_join(sets, large_regions, ["region"], "left_semi")
        if self.all_links or self.counted:
            sets = sets.withColumn("label", col("set_id"))
        else:
            centre_links = materialize_and_coalesce(
                self._links_to_centres(sets, centres)
            )
            sets = with_component_root(
                sets, connected_components(centre_links), "set_id", "label"
            )
            links = links.unionByName(centre_links)
        return links.unionByName(self._links_across_branches(sets))

    def _centres(self, sets: DataFrame) -> DataFrame:
        """Pair each set with the centre set of every token in its prefix.

        The prefix ends where the remaining tokens alone could not reach the threshold. A token's
        centre is the set with the largest fraction of its weight in the suffix from that token on.
        """
        threshold = self.threshold

        def explode_prefixes(batches: Batches) -> Batches:
            for batch in batches:
                tokens = batch["tokens"].flatten()
                rows = batch["tokens"].value_parent_indices().to_numpy()
                weights = tokens.field("weight").to_numpy()
                sizes = batch["size"].to_numpy()[rows]
                suffix_weights = (
                    np.cumsum(batch["shared"].to_numpy())[rows]
                    - np.cumsum(weights)
                    + weights
                )
                columns = [
                    batch["set_id"].take(rows),
                    *tokens.flatten()[:2],
                    suffix_weights / sizes,
                ]
                entries = pa.record_batch(
                    columns, ["set_id", "n_sets", "token", "rest"]
                )
                yield entries.filter(
                    suffix_weights * threshold.denominator
                    >= sizes * threshold.numerator
                )

        schema = "set_id bigint, n_sets bigint, token bigint, rest double"
        entries = materialize_and_coalesce(sets.mapInArrow(explode_prefixes, schema))
        token_centres = entries.groupBy("token").agg(
            F.max(struct("rest", "set_id"))["set_id"].alias("centre"),
            count("*").alias("n"),
        )
        return materialize_and_coalesce(
            lookup_join(
                entries,
                materialize_and_coalesce(token_centres.where("n > 1")),
                ["token"],
            )
            .where("set_id != centre")
            .groupBy("set_id", "centre")
            .agg(F.sum("n").alias("pull"))
        )

    def _links_to_centres(self, sets: DataFrame, centres: DataFrame) -> DataFrame:
        """Assign each set to its highest-`pull` centre, and join them one page at a time."""
        assignments = centres.groupBy("set_id").agg(
            F.max(struct("pull", "centre"))["centre"].alias("centre")
        )
        members = sets.join(assignments, "set_id")
        page_counts = materialize_and_coalesce(
            members.groupBy("centre").agg(_page_count())
        )
        members = _assign_pages(members, page_counts, ["centre"]).withColumn(
            "side", lit("right")
        )
        centre_sets = (
            sets.withColumn("centre", col("set_id"))
            .join(page_counts, "centre")
            .withColumns({"page": _explode_pages("pages"), "side": lit("left")})
        )
        return self._join_tiles(members.unionByName(centre_sets), ["centre", "page"])

    def _links_across_branches(self, sets: DataFrame) -> DataFrame:
        """Group the sets into branches and join the candidate branch pairs page by page.

        A component larger than half a page is its own branch; other sets are bucketed by size.
        """
        costs = sets.groupBy("label").agg(
            F.sum(_estimate_set_cost()).alias("connected")
        )
        large_components = materialize_and_coalesce(
            costs.where(col("connected") > PAGE_TOKENS // 2)
        )
        is_connected = col("connected").isNotNull()
        bucket = when(is_connected, col("label")).otherwise(
            floor(log(BAND_RATIO, "size"))
        )
        branch_key = struct(
            "region", is_connected.alias("is_connected"), bucket.alias("name")
        )
        sets = lookup_join(sets, large_components, ["label"], "left")
        sets = materialize_and_coalesce(
            sets.select(branch_key.alias("branch"), "label", *self._set_columns())
        )

        branches = _compute_bounding_boxes(sets)
        tiles = (
            self._branch_pairs(branches)
            .withColumn("left_page", _explode_pages("left.pages"))
            .repartition("left.branch", "right.branch", "left_page")
            .withColumn("right_page", _explode_pages("right.pages"))
            .where("left.branch != right.branch OR left_page <= right_page")
            .selectExpr(
                "struct(left.branch AS branch, left_page AS page) AS left",
                "struct(right.branch AS branch, right_page AS page) AS right",
            )
        )
        tile_pages = tiles.select("*", inline(array_distinct(array("left", "right"))))
        side = "IF(left = right, 'both', IF(left = (branch, page), 'left', 'right'))"
        members = _assign_pages(sets, branches.select("branch", "pages"), ["branch"])
        members = members.join(tile_pages, ["branch", "page"]).withColumn(
            "side", expr(side)
        )
        return self._join_tiles(members, ["left", "right"])

    def _branch_pairs(self, branches: DataFrame) -> DataFrame:
        """Return each region's `left`/`right` branch pairs whose bounding boxes allow new links."""
        left = branches.select("branch.region", struct("*").alias("left"))
        minima = zip_with("left.corner", "right.corner", lambda x, y: least(x, y))
        max_overlap = aggregate(minima, lit(0).cast("long"), lambda acc, x: acc + x)
        return (
            left.join(left.withColumnRenamed("left", "right"), "region")
            .where("left.branch <= right.branch")
            .where("left.branch != right.branch OR NOT left.branch.is_connected")
            .where(
                meets_jaccard_threshold(
                    max_overlap, col("left.size"), col("right.size"), self.threshold
                )
            )
        )

    def _set_columns(self) -> list[str]:
        return ["set_id", "size", "tokens", *(["copies"] if self.counted else [])]

    def _join_tiles(self, members: DataFrame, tile_keys: list[str]) -> DataFrame:
        """In each tile, build an R-tree on the right `side` and probe it with the left."""
        label = col("label" if "label" in members.columns else "set_id").alias("label")
        schema = COUNTED_LINKS if self.counted else LINKS
        return (
            members.select(*tile_keys, "side", label, *self._set_columns())
            .repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(lambda table: self._join_tile(table), schema)
        )

    def _join_tile(self, table: pa.Table) -> pa.Table:
        batch = table.sort_by("set_id").combine_chunks().to_batches()[0]
        sets = WeightedSets.from_batch(batch)
        side = batch["side"].to_numpy(zero_copy_only=False)
        set_ids = batch["set_id"].to_numpy()
        labels = batch["label"].to_numpy().copy()
        is_candidate, links = side != "left", []
        copies = batch["copies"].to_numpy() if self.counted else None
        counts = np.zeros(len(batch), np.int64)
        if is_candidate.any():
            tree = RTree(sets, np.flatnonzero(is_candidate), self.threshold)
            for row in np.flatnonzero(side != "right"):
                is_candidate[row] = False
                in_other_component = labels != labels[row]
                matches, jaccard = tree.similar_to(
                    row, is_candidate & (in_other_component | self.counted)
                )
                if self.counted:
                    counts[row] += copies[matches].sum()
                    counts[matches] += copies[row]
                    matches, jaccard = (
                        matches[in_other_component[matches]],
                        jaccard[in_other_component[matches]],
                    )
                if not self.all_links and len(matches):
                    merged_labels, first_indices = np.unique(
                        labels[matches], return_index=True
                    )
                    matches = matches[first_indices]
                    jaccard = jaccard[first_indices]
                    labels[np.isin(labels, merged_labels)] = labels[row]
                if len(matches):
                    links.append(
                        [np.full(len(matches), set_ids[row]), set_ids[matches], jaccard]
                    )
        schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
        link_table = pa.table(
            list(map(np.concatenate, zip(*links))) or [[], [], []], schema=schema
        )
        if not self.counted:
            return link_table
        ids = set_ids[counts > 0]
        self_links = {
            "a": ids,
            "b": ids,
            "jaccard": np.ones(len(ids)),
            "linked": counts[counts > 0],
        }
        return pa.concat_tables(
            [link_table, pa.table(self_links)], promote_options="default"
        )


def _page_count() -> Column:
    return ceil(F.sum(_estimate_set_cost()) / PAGE_TOKENS).alias("pages")


def _explode_pages(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _assign_pages(
    sets: DataFrame, page_counts: DataFrame, keys: list[str]
) -> DataFrame:
    return lookup_join(sets, page_counts, keys).withColumn(
        "page", pmod("set_id", "pages")
    )


def _compute_bounding_boxes(sets: DataFrame) -> DataFrame:
    """Return each branch's upper `corner`, minimum `size` and number of `pages`."""

    def compute_partial_corners(batches: Batches) -> Batches:
        for batch in batches:
            starts = find_run_starts(*map(np.asarray, batch["branch"].flatten()))
            corners = np.maximum.reduceat(WeightedSets.from_batch(batch).points, starts)
            yield pa.record_batch(
                {"branch": batch["branch"].take(starts), "corner": list(corners)}
            )

    schema = sets.select("branch", lit(None).cast("array<int>").alias("corner")).schema
    corners = (
        sets.sortWithinPartitions("branch")
        .mapInArrow(compute_partial_corners, schema)
        .select("branch", posexplode("corner"))
        .groupBy("branch", "pos")
        .agg(F.max("col").alias("count"))
        .groupBy("branch")
        .agg(sort_array(collect_list(struct("pos", "count")))["count"].alias("corner"))
    )
    sizes = sets.groupBy("branch").agg(F.min("size").alias("size"), _page_count())
    return materialize_and_coalesce(sizes.join(corners, "branch"))
