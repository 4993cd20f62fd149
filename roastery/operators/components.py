"""Connected components of a graph whose links are rows.

Every round each vertex takes the smallest label among its neighbours, passes it on to
the vertex that its old label names (so whole trees move at once), and then takes the
label of its label.  Long chains therefore need a number of rounds that grows with the
logarithm of their length.  Rounds go on until no label changes, and each is
checkpointed, so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.session import cut_lineage


def component_labels(links: DataFrame) -> DataFrame:
    """(id, label) of every vertex with a link; label is the smallest id of its component.

    ``links`` has ``src`` and ``dst`` in any direction; repeated links, loops and nulls do no harm.
    """
    links = links.select("src", "dst").where("src is not null and dst is not null and src != dst")
    links = cut_lineage(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = links.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("label"))
    labels = cut_lineage(labels.select("id", F.least("id", "label").alias("label")))
    while True:
        offered = links.join(labels, links["dst"] == labels["id"]).groupBy(links["src"].alias("id")).agg(F.min("label").alias("offer"))
        moved = labels.join(offered, "id")
        own = moved.select("id", F.least("label", "offer").alias("label"), F.col("label").alias("old"))
        roots = moved.where("offer < label").select(F.col("label").alias("id"), F.col("offer").alias("label"), F.lit(None).alias("old"))
        merged = own.unionByName(roots).groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        parents = merged.select(F.col("id").alias("label"), F.col("label").alias("parent"))
        jumped = cut_lineage(merged.join(parents, "label").select("id", F.least("label", "parent").alias("label"), "old"))
        labels = jumped.select("id", "label")
        if jumped.where("label < old").isEmpty():
            return labels
