"""Connected components using local union-find within tasks and graph contraction across them."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from chartlake.operators.components import connected_components


class UnionFind:
    """Disjoint-set forest in which the root of each set is the member with the lowest `rank`."""

    def __init__(self, rank: Callable[[int], int] = int):
        self.parents: dict[int, int] = {}
        self._rank = rank

    def root(self, node: int) -> int:
        while (parent := self.parents.setdefault(node, node)) != node:
            self.parents[node] = node = self.parents[parent]
        return node

    def unite(self, node: int, other: int) -> bool:
        """Merge the sets containing the two nodes. Return False if they were already in the same set."""
        low_root, high_root = sorted(
            (self.root(node), self.root(other)), key=self._rank
        )
        self.parents[high_root] = low_root
        return low_root != high_root


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by a representative node."""
    return connected_components(edges, _merge_into_roots)


def _merge_into_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each Arrow batch of edges and map every node to its lowest-ranked root across batches."""

    def rank(node: int) -> int:
        return xxhash.xxh3_64_intdigest(b"%d" % node, seed) >> 1

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            union_find = UnionFind(rank)
            for edge in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
                union_find.unite(*edge)
            nodes = list(union_find.parents)
            roots = [*map(union_find.root, nodes)]
            yield pa.record_batch(
                {"node": nodes, "into": roots, "rank": [*map(rank, roots)]}
            )

    local_roots_df = edges.mapInArrow(
        find_local_roots, "node bigint, into bigint, rank bigint"
    )
    return local_roots_df.groupBy("node").agg(min_by("into", "rank").alias("into"))
