"""Random LSH trees for the chosen-path join (Christiani, Pagh and Sivertsen, 2018), implemented as column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.near_duplicates.shingles import SKETCH_DTYPE, SKETCH_SIZE

# Expected number of child nodes shared by a pair at the threshold. A value above 1 keeps the pair's collision
# probability from decaying to zero with depth.
_SHARED_BRANCHES = 1.125
# Branching needs no shuffle but computing node sizes does, so sizes are only computed every few levels.
LEVELS_PER_ROUND = 3


@dataclass(frozen=True)
class LshForest:
    """A forest with enough independent trees that a pair at ``threshold`` collides at any depth with probability ``recall``."""

    threshold: float
    recall: float
    seed: int = 0

    @property
    def fan_out(self) -> float:
        """The mean number of sketch positions that a node selects."""
        return _SHARED_BRANCHES / self.threshold

    @property
    def trees(self) -> int:
        """The number of trees needed to reach ``recall``.

        A pair's shared paths form a branching process, and a tree misses the pair if that process goes extinct.
        """
        min_branches, extra_branch_prob = divmod(self.fan_out, 1)
        miss_prob = 0.0
        for _ in range(1000):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    def roots(self, sketches: DataFrame) -> DataFrame:
        """Replicate each row once per tree, with ``node`` set to that tree's root."""
        replicated = sketches.withColumn(
            "node", F.explode(F.sequence(F.lit(1), F.lit(self.trees)))
        )
        return replicated.withColumn("node", F.xxhash64(F.lit(self.seed), "node"))

    def descend(self, members: DataFrame) -> DataFrame:
        """Descend ``LEVELS_PER_ROUND`` levels and return the resulting ``node`` and ``doc_id`` rows.

        Each node selects a few sketch positions. For each position, a document moves to the child keyed by its token
        at that position, so two documents collide with a probability equal to their similarity.
        """
        num_branches = F.floor(self.fan_out + F.pmod("node", F.lit(1024)) / 1024)
        position = F.pmod(F.xxhash64("node", "branch"), F.lit(SKETCH_SIZE)).cast("int")
        token = F.substring(
            "sketch", position * SKETCH_DTYPE.itemsize + 1, F.lit(SKETCH_DTYPE.itemsize)
        )
        for _ in range(LEVELS_PER_ROUND):
            members = members.withColumn(
                "branch", F.explode(F.sequence(F.lit(1), num_branches))
            )
            members = members.withColumn("node", F.xxhash64("node", "branch", token))
        return members.select("node", "doc_id")
