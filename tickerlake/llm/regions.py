"""A metric-space similarity join on Spark. Regions too large for one task are recursively partitioned around pivots.

A member is a row with a ``region``, ``doc_id``, duplicate count (``copies``) and ``shingles``. Two members can match
only if their ordered ``rarest`` arrays share a key and they are not both flagged ``aloof``.

Each pair is compared at most once. ``barred`` is a bitmask with one bit for each split that replicated the member into
another cell (``guest``). In a region created for a key, ``earlier`` holds the member's preceding keys. Pairs that share
such a bit or key are skipped because another region covers them.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrays import lengths_to_offsets
from tickerlake.llm.scratch import Scratch
from tickerlake.llm.voronoi import Sets, Space
from tickerlake.operators.aggregate import summarise
from tickerlake.operators.components import local_connected_components
from tickerlake.operators.joins import join_lookup

# Each split uses one bit of ``barred``. The next two bits identify the sides of a tile, and a third flags ``aloof`` rows.
MAX_SPLITS = 60

# Pivot partitioning has stalled if a region retains more than this fraction of its parent's load. The region is either
# a single dense cluster, or so sparse that few members are near any pivot.
STALLED_SPLIT_RATIO = 0.9

_MEMBER_COLUMNS = ["doc_id", "copies", "shingles", "rarest", "earlier", "weight"]
_ASSIGNMENT_SCHEMA = (
    "region long, doc_id long, copies long, shingles binary, rarest array<long>, earlier array<long>, weight long,"
    " barred long, load long, cell long, guest boolean, pivot long, distance double"
)


@dataclass(frozen=True)
class RegionJoin:
    """A similarity join limited to about ``capacity`` shingles and ``max_sets`` sets per task, or twice that per tile."""

    space: Space = Space()
    capacity: int = 1_000_000
    max_sets: int = 600

    def run(self, members: DataFrame, count_links: bool, scratch: Scratch) -> DataFrame:
        """Return rows of ``doc_id``, a connected ``root`` and ``links``, which sums to the document's match count.

        If ``count_links`` is false, pairs already known to be connected are skipped, so the sums undercount.
        """
        members = _initialise_regions(
            members.selectExpr(
                "*",
                "CAST(NULL AS ARRAY<BIGINT>) AS earlier",
                f"greatest(length(shingles) div 8, {self.capacity // self.max_sets}) AS weight",
                f"shiftleft(bigint(aloof), {MAX_SPLITS + 2}) AS barred",
            )
        )
        results = []
        for depth in range(MAX_SPLITS + 1):
            members = scratch.keep(members)
            loads_df = scratch.keep(self._loads(members, last=depth == MAX_SPLITS))
            by_strategy = {
                strategy: join_lookup(
                    members,
                    loads_df.filter(F.col("fate") == strategy),
                    ["region"],
                    "inner",
                )
                for (strategy,) in loads_df.select("fate").distinct().collect()
            }
            if "fits" in by_strategy:
                results.append(self._join_groups(by_strategy["fits"], ["region"]))
            if "dense" in by_strategy:
                results.append(
                    self._join_in_rings(by_strategy["dense"], count_links, scratch)
                )
            subregions = (
                [self._split(by_strategy["split"], depth, scratch)]
                if "split" in by_strategy
                else []
            )
            if "scattered" in by_strategy:
                subregions.append(_split_regions_by_key(by_strategy["scattered"]))
            if not subregions:
                break
            members = reduce(DataFrame.unionByName, subregions)
        return reduce(
            DataFrame.union,
            results,
            members.selectExpr("doc_id", "doc_id AS root", "0L AS links").limit(0),
        )

    def _loads(self, members: DataFrame, last: bool) -> DataFrame:
        aggregations = {
            "load": "sum(weight)",
            "n": "count(*)",
            "stuck": f"sum(weight) > {STALLED_SPLIT_RATIO} * max(parent_load)",
            "scattered": f"every(distance > {2 * self.space.radius}D AND earlier IS NULL)",
        }
        strategy = f"""CASE WHEN load <= {self.capacity} THEN 'fits' WHEN {last} THEN 'dense' WHEN NOT stuck THEN 'split'
                        WHEN scattered THEN 'scattered' ELSE 'dense' END"""
        return (
            summarise(members, ["region"], aggregations)
            .filter("n > 1")
            .selectExpr("region", "load", f"{strategy} AS fate")
        )

    def _split(self, members: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
        """Split each region around pivots chosen from a sample, replicating them to every chunk of the region."""
        n_chunks_expr = f"(load div {self.capacity} + 1)"
        rank_expr = "row_number() OVER (PARTITION BY region ORDER BY xxhash64(region, doc_id)) AS draw"
        sample = members.selectExpr("region", "load", "doc_id", "shingles", rank_expr)
        sample = sample.filter(f"draw <= {self.space.sample_size}")
        select_pivots = partial(_select_pivots, self.space)
        pivots = scratch.keep(
            sample.groupBy("region").applyInArrow(
                lambda table: select_pivots(table), sample.schema
            )
        )
        replicated_pivots_df = pivots.selectExpr(
            "*", f"explode(sequence(0L, {n_chunks_expr} - 1)) AS piece"
        )
        chunked_df = members.selectExpr(
            "region",
            *_MEMBER_COLUMNS,
            "barred",
            "load",
            f"pmod(xxhash64(doc_id), {n_chunks_expr}) AS piece",
        )
        cogrouped = chunked_df.groupBy("region", "piece").cogroup(
            replicated_pivots_df.groupBy("region", "piece")
        )
        return cogrouped.applyInArrow(
            partial(_assign_to_regions, self.space), _ASSIGNMENT_SCHEMA
        ).selectExpr(
            "xxhash64(region, cell) AS region",
            *_MEMBER_COLUMNS,
            f"barred | shiftleft(bigint(guest), {depth}) AS barred",
            "load AS parent_load",
            "`pivot`",
            "distance",
        )

    def _join_in_rings(
        self, members: DataFrame, count_links: bool, scratch: Scratch
    ) -> DataFrame:
        """Join a dense cluster by bucketing its members into rings by distance from the pivot.

        *Core* members match the pivot and need not be compared with each other: within half the radius every pair
        matches, and within the full radius they are at least connected. The remaining pairs are compared in tiles of
        bounded size, pruning those whose rings are too far apart to match.
        """
        core_condition = f"distance <= {self.space.sure_radius}D"
        if count_links:
            core_condition = (
                f"distance <= {self.space.sure_radius / 2}D AND get(earlier, 0) IS NULL"
            )
        ring_keys = ["region", "barred", "core", "ring"]
        members = scratch.keep(
            members.selectExpr(
                "*",
                f"{core_condition} AS core",
                f"floor(distance / {self.space.radius / 2}D) AS ring",
            )
        )
        aggregations = {
            "pieces": f"sum(weight) div {self.capacity} + 1",
            "documents": "sum(copies)",
        }
        rings_df = scratch.keep(summarise(members, ring_keys, aggregations))
        left_df, right_df = (
            rings_df.selectExpr("region", f"struct(* EXCEPT (region)) AS {side}")
            for side in "ab"
        )
        ring_pairs_df = left_df.join(right_df, "region").filter(
            "(a.barred & b.barred) = 0 AND abs(a.ring - b.ring) <= 2"
        )

        core_pairs_df = ring_pairs_df.filter("a.core AND b.core").selectExpr(
            "region", "a.*", "b.documents AS partners"
        )
        core_links_df = join_lookup(
            members.filter("core"),
            summarise(core_pairs_df, ring_keys, {"partners": "sum(partners)"}),
            ring_keys,
        )
        core_links_df = core_links_df.selectExpr(
            "doc_id", "`pivot`", "coalesce(partners, 0) - if(barred = 0, copies, 0)"
        )

        tiles_df = (
            ring_pairs_df.filter("a <= b AND NOT (a.core AND b.core)")
            .selectExpr("*", "explode(sequence(0L, a.pieces - 1)) AS i")
            .repartition("region", "a", "i")
            .selectExpr("*", "explode(sequence(if(a = b, i, 0L), b.pieces - 1)) AS j")
            .selectExpr(
                "*", "xxhash64(a, i, b, j) AS tile", "a = b AND i = j AS diagonal"
            )
            .selectExpr(
                "region",
                "tile",
                "diagonal",
                "stack(2, a, i, 0, b, j, 1) AS (side, piece, bit)",
            )
            .filter("NOT diagonal OR bit = 0")
            .selectExpr(
                "region",
                "side.*",
                "piece",
                "tile",
                f"if(diagonal, 0, shiftleft(1L, {MAX_SPLITS} + bit)) mark",
            )
        )
        chunked_df = join_lookup(members, rings_df, ring_keys, "inner").withColumn(
            "piece", F.expr("pmod(xxhash64(doc_id), pieces)")
        )
        tiled_df = join_lookup(
            chunked_df, tiles_df.drop(*aggregations), [*ring_keys, "piece"], "inner"
        )
        return core_links_df.union(
            self._join_groups(
                tiled_df.withColumn("barred", F.expr("barred | mark")),
                ["region", "tile"],
            )
        )

    def _join_groups(self, members: DataFrame, keys: list[str]) -> DataFrame:
        groups = members.select(
            *keys, "doc_id", "copies", "shingles", "barred", "earlier"
        ).groupBy(*keys)
        join_group = partial(_join_within_region, self.space)
        return groups.applyInArrow(
            lambda table: join_group(table), "doc_id long, root long, links long"
        )


def _initialise_regions(members: DataFrame) -> DataFrame:
    default_exprs = [
        "double('inf') AS parent_load",
        "doc_id AS `pivot`",
        "1D AS distance",
    ]
    return members.selectExpr("region", *_MEMBER_COLUMNS, "barred", *default_exprs)


def _split_regions_by_key(members: DataFrame) -> DataFrame:
    """Split sparse regions into one subregion per key in their members' ``rarest`` arrays."""
    exploded_df = members.selectExpr("*", "posexplode(rarest) AS (place, key)")
    column_updates = {
        "region": F.xxhash64("region", "key"),
        "earlier": F.expr("slice(rarest, 1, place)"),
    }
    return _initialise_regions(exploded_df.withColumns(column_updates))


def _select_pivots(space: Space, sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("draw")
    pivots = sample.take(space.choose_pivots(Sets.of(sample["shingles"])))
    return pivots.drop_columns("draw").append_column(
        "draw", pa.array(range(len(pivots)), pa.int32())
    )


def _assign_to_regions(space: Space, piece: pa.Table, pivots: pa.Table) -> pa.Table:
    pivots = pivots.sort_by("draw")
    assignments = space.place(Sets.of(piece["shingles"]), Sets.of(pivots["shingles"]))
    members = piece.drop_columns("piece").take(assignments.rows)
    cell_columns = {
        "cell": assignments.cells,
        "guest": assignments.guests,
        "pivot": pivots["doc_id"].take(assignments.pivots),
    }
    return pa.table(
        {name: members[name] for name in members.column_names}
        | cell_columns
        | {"distance": assignments.distances}
    )


def _join_within_region(space: Space, members: pa.Table) -> pa.Table:
    members = members.sort_by("doc_id")
    doc_ids, copies, exclusion_bits = (
        members[name].to_numpy() for name in ("doc_id", "copies", "barred")
    )
    candidate_mask = exclusion_bits[:, None] & exclusion_bits == 0
    earlier_keys = members["earlier"].combine_chunks()
    if len(keys := earlier_keys.flatten().to_numpy().view(np.uint64)):
        candidate_mask &= (
            Sets(
                keys, lengths_to_offsets(earlier_keys.value_lengths().to_numpy())
            ).overlaps()[0]
            == 0
        )
    adjacency = np.zeros_like(candidate_mask)
    for left, right in space.links(Sets.of(members["shingles"]), candidate_mask):
        adjacency[left, right] = True
    roots = local_connected_components(len(members), *np.nonzero(adjacency))
    return pa.table(
        {
            "doc_id": doc_ids,
            "root": doc_ids[roots],
            "links": (adjacency | adjacency.T) @ copies,
        }
    )
