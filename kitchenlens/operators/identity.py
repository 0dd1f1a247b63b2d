"""Which branch codes and names belong to one physical branch.

Codes and names form a bipartite graph: a code and a name are linked when some
record pairs them. Codes in one connected component are one branch. Components
are found by min-label propagation over the edge table: every round, each name
takes the least label of its codes and each code the least label of its names,
until no label changes. Each round is a pair of joins and aggregations; the
lineage is cut every few rounds with a checkpoint in the shared folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.session import cut_lineage

CHECKPOINT_EVERY = 4


def code_components(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Label every code with the least code of its component.

    ``pairs``: (code, name) edges, both non-null. ``codes``: every code to label,
    including codes that have no edge (they are their own component).
    """
    edges = pairs.select("code", "name").distinct()
    labels = codes.select("code").distinct().withColumn("label", F.col("code"))
    for i in count():
        name_labels = edges.join(labels, "code").groupBy("name").agg(F.min("label").alias("label"))
        from_names = edges.join(name_labels, "name").groupBy("code").agg(F.min("label").alias("_via"))
        updated = labels.join(from_names, "code", "left").select(
            "code", F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label"),
            (F.col("_via") < F.col("label")).alias("_changed"),
        )
        if (i + 1) % CHECKPOINT_EVERY == 0:
            updated = cut_lineage(updated)
        else:
            updated = updated.persist()
        changed = updated.where(F.col("_changed")).limit(1).count() > 0
        labels = updated.select("code", "label")
        if not changed:
            break
    return labels


def branch_identities(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Per code: its entity (least code of the component) and the codes and names in it."""
    labels = code_components(pairs, codes)
    edges = pairs.select("code", "name").distinct()
    names = edges.join(labels, "code").groupBy("label").agg(F.count_distinct("name").alias("names_in_entity"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("codes_in_entity"))
    return (
        labels.join(sizes, "label").join(names, "label", "left")
        .select(
            F.col("code").alias("branch_code"),
            F.col("label").alias("entity_code"),
            "codes_in_entity",
            F.coalesce("names_in_entity", F.lit(0)).cast("long").alias("names_in_entity"),
        )
    )
