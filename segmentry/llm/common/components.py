"""Connected components via hooking and pointer jumping. Edges and labels are never collected to the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.common.steps import (
    checkpoint_and_count,
    release_broadcasts,
    drop_size_estimate,
)
from segmentry.operators.common.joins import salted_join
from segmentry.operators.common.sizing import fits_broadcast, create_local_df

_BYTES_PER_LABEL = 16


@dataclass(frozen=True)
class ConnectedComponents:
    """Maps each ``member`` to the smallest id in its component (``root``). Ids without a row are their own root."""

    labels: DataFrame
    size: int

    @classmethod
    def unlinked(cls, spark: SparkSession) -> ConnectedComponents:
        """Return the initial state, in which every id is its own component."""
        return cls(create_local_df(spark, [], "member bigint, root bigint"), 0)

    @classmethod
    def _stored(cls, labels: DataFrame, size: int) -> ConnectedComponents:
        """Wrap checkpointed labels, releasing the broadcasts and size estimate that earlier steps left on the driver."""
        release_broadcasts(labels.sparkSession)
        return cls(drop_size_estimate(labels), size)

    def with_root(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        """Look up the root of each id in ``id_col`` and write it to ``output_col``."""
        if not self.size:
            return df.withColumn(output_col, F.col(id_col))
        labels = self.labels.select(
            F.col("member").alias(id_col), F.col("root").alias("found_root")
        )
        if fits_broadcast(df.sparkSession, self.size * _BYTES_PER_LABEL):
            joined = df.join(F.broadcast(labels), id_col, "left")
        else:
            joined = salted_join(df, labels, [id_col], "left")
        return joined.withColumn(output_col, F.coalesce("found_root", id_col)).drop(
            "found_root"
        )

    def linked(self, edges: DataFrame) -> ConnectedComponents:
        """Return the components after adding ``edges``, a materialized DataFrame of id pairs ``a`` and ``b``.

        Each iteration hooks every root onto its smallest neighbouring root. Two iterations at least halve the number
        of roots.
        """
        components, has_pending_edges = self, True
        while has_pending_edges:
            root_edges = components.with_root(
                components.with_root(edges, "a", "a"), "b", "b"
            ).filter("a <> b")
            smaller_root = F.least("a", "b")
            hooks, num_hooks = checkpoint_and_count(
                root_edges.groupBy(F.greatest("a", "b").alias("member")).agg(
                    F.min(smaller_root).alias("root"),
                    (F.min(smaller_root) < F.max(smaller_root)).alias(
                        "has_other_links"
                    ),
                )
            )
            if not num_hooks:
                break
            updated = ConnectedComponents._stored(
                hooks.select("member", "root"), num_hooks
            )._flattened()
            if components.size:
                relabelled = updated.with_root(components.labels, "root", "root")
                updated = ConnectedComponents._stored(
                    *checkpoint_and_count(relabelled.unionByName(updated.labels))
                )
            components = updated
            has_pending_edges = not hooks.filter("has_other_links").isEmpty()
        return components

    def _flattened(self) -> ConnectedComponents:
        """Apply pointer jumping until every member points directly to its root."""
        current, num_changed = self, True
        while num_changed:
            next_labels = current.with_root(current.labels, "root", "next_root")
            next_labels, num_changed = checkpoint_and_count(
                next_labels, F.expr("int(next_root <> root)")
            )
            current = ConnectedComponents._stored(
                next_labels.selectExpr("member", "next_root AS root"), self.size
            )
        return current
