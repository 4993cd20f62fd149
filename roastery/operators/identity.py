"""Customer identity resolution: linked-record clusters and probable duplicates.

Clusters: records sharing a cleaned email or phone number are linked.  Each shared
value is turned into a star (every id linked to the smallest id holding the value)
rather than all pairs, so a value shared by millions of records yields millions of
edges, not their square; ``components`` then joins them into clusters, however long
the chains between records are.

Duplicates: names within Levenshtein distance 2 in the same country and postcode.
A name meets every other name of its postcode where there are few.  In a crowded
postcode that would be too many pairs, so each name is cut into three segments there; by the pigeonhole principle two names within distance 2 share one
segment of either of them unchanged, so it is enough to look for the segments of
the longer (or equally long) name in the shorter one.  Twelve places do for that
(see ``SHARED_SEGMENTS``).  Names are joined on (country, postcode, partner length,
segment number, segment text), so only pairs sharing a segment are compared, and
``levenshtein`` confirms them before anything is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.text import clean_lower, collapse_ws, digits_only, strip_ws
from roastery.operators.components import component_labels
from roastery.operators.history import CUSTOMER_ATTRIBUTES


def identity_keys(customers: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """(customer_id, key) for each cleaned email (non-empty) and phone (enough digits) of a record."""
    rows = customers.where(F.col("customer_id").isNotNull())
    email = clean_lower("email")
    phone = digits_only("phone_number")
    emails = rows.where(email.isNotNull() & (email != "")).select("customer_id", F.concat(F.lit("e:"), email).alias("key"))
    phones = rows.where(F.length(phone) >= min_phone_digits).select(
        "customer_id", F.concat(F.lit("p:"), phone).alias("key")
    )
    return emails.unionByName(phones).distinct()


def star_edges(keys: DataFrame) -> DataFrame:
    """Edges (src, dst) linking every id to the smallest id sharing one of its keys."""
    roots = keys.groupBy("key").agg(F.min("customer_id").alias("root"))
    return keys.join(roots, "key").where(F.col("customer_id") != F.col("root")).select(
        F.col("customer_id").alias("src"), F.col("root").alias("dst")
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id in its component) and cluster_size."""
    ids = customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id")).distinct()
    found = component_labels(star_edges(identity_keys(customers)))
    labels = ids.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def master_records(customers: DataFrame, clusters: DataFrame, int_orders_enriched: DataFrame) -> DataFrame:
    """One record per identity cluster, with its members' most frequent details and their joint orders.

    Values are compared after cleaning; ties go to the smallest value.  ``clusters`` maps each
    customer_id to its cluster_id.
    """
    members = clusters.select("customer_id", F.col("cluster_id").alias("master_id"))
    records = customers.where(F.col("customer_id").isNotNull()).join(members, "customer_id")
    cleaned = {c: clean_lower(c) if c == "email" else strip_ws(c) for c in CUSTOMER_ATTRIBUTES}
    details = F.explode(F.array(*[F.struct(F.lit(c).alias("detail"), v.alias("value")) for c, v in cleaned.items()]))
    votes = (
        records.select("master_id", details.alias("d")).select("master_id", "d.*").where("value != ''")
        .groupBy("master_id", "detail", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("master_id", "detail").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("value"))
    )
    chosen = votes.groupBy("master_id").agg(*[F.max(F.when(F.col("detail") == c, F.col("value"))).alias(c) for c in CUSTOMER_ATTRIBUTES])
    # Summed per customer and order first, so a customer with very many lines meets the clusters with few rows.
    orders = int_orders_enriched.groupBy("customer_id", "order_id").agg(F.sum("total_sales").alias("spend"))
    bought = orders.join(members, "customer_id").groupBy("master_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("spend").cast("decimal(38,2)").alias("spend")
    )
    sizes = members.groupBy("master_id").agg(F.count(F.lit(1)).alias("member_ids"))
    return sizes.join(chosen, "master_id", "left").join(bought, "master_id", "left").select(
        "master_id", "member_ids", *CUSTOMER_ATTRIBUTES, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "spend"
    )


# --- probable duplicates ---------------------------------------------------------------

PLACE = ["country_n", "postcode_n"]


def _shared_segments() -> list[tuple[int, int, int]]:
    """(how much longer the partner is, segment, how far it moved) for every way that a segment can be shared.

    The first segment up to which there were fewer edits than segments is unchanged, with
    at most one edit per segment before it and the rest of the two edits behind it.  So
    segment ``i`` moved by at most ``i`` from the start and by at most ``2 - i`` from the end.
    """
    return [
        (longer, i, moved)
        for longer in range(3) for i in range(3) for moved in range(-i, i + 1)
        if abs(moved + longer) <= 2 - i
    ]


SHARED_SEGMENTS = _shared_segments()


def _segment(length: F.Column, i: int) -> tuple[F.Column, F.Column]:
    """(0-based start, length) of segment ``i`` of 3 for a string of ``length`` characters."""
    q = F.floor(length / 3).cast("int")
    r = (length % 3).cast("int")
    lens = [q + F.when(F.lit(j) >= F.lit(3) - r, 1).otherwise(0) for j in range(3)]
    start = F.lit(0)
    for j in range(i):
        start = start + lens[j]
    return start, lens[i]


def _normalised_names(customers: DataFrame) -> DataFrame:
    return (
        customers.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
        .select(
            "customer_id",
            collapse_ws(F.lower("customer_name")).alias("name"),
            F.lower(strip_ws("country")).alias("country_n"),
            F.lower(strip_ws("postcode")).alias("postcode_n"),
        )
        .where(F.col("country_n").isNotNull() & F.col("postcode_n").isNotNull())
        .distinct()
        .withColumn("len", F.length("name"))
    )


def _close_pairs(pairs: DataFrame, once: Column, max_distance: int) -> DataFrame:
    """Of joined names (probe_id, probe_name) and (customer_id, name), each pair within the distance."""
    distance = F.levenshtein("probe_name", "name", max_distance)  # -1 beyond it
    return pairs.where(once & (distance >= 0)).select(
        F.least("probe_id", "customer_id").alias("id_a"),
        F.greatest("probe_id", "customer_id").alias("id_b"),
        F.when(F.col("probe_id") < F.col("customer_id"), F.col("probe_name")).otherwise(F.col("name")).alias("name_a"),
        F.when(F.col("probe_id") < F.col("customer_id"), F.col("name")).otherwise(F.col("probe_name")).alias("name_b"),
        distance.alias("distance"),
    )


def _pairs_by_segment(names: DataFrame, max_distance: int) -> DataFrame:
    """Close pairs among names that share a segment."""
    index = names.select(
        "customer_id", "name", "country_n", "postcode_n", "len",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("seg"), F.col("name").substr(_segment(F.col("len"), i)[0] + 1,
                                                                     _segment(F.col("len"), i)[1]).alias("text"))
            for i in range(3)
        ])).alias("s"),
    ).select("customer_id", "name", "country_n", "postcode_n", "len", "s.seg", "s.text")

    shifts = F.array(*[
        F.struct(F.lit(dl).alias("dl"), F.lit(i).alias("seg"), F.lit(dp).alias("dp")) for dl, i, dp in SHARED_SEGMENTS
    ])
    probes = names.select("customer_id", "name", "country_n", "postcode_n", "len", F.explode(shifts).alias("p"))
    partner_len = F.col("len") + F.col("p.dl")
    starts = [_segment(partner_len, i) for i in range(3)]
    start = F.when(F.col("p.seg") == 0, starts[0][0]).when(F.col("p.seg") == 1, starts[1][0]).otherwise(starts[2][0])
    length = F.when(F.col("p.seg") == 0, starts[0][1]).when(F.col("p.seg") == 1, starts[1][1]).otherwise(starts[2][1])
    at = start + F.col("p.dp")
    probes = probes.where((partner_len >= 0) & (at >= 0) & (at + length <= F.col("len"))).select(
        F.col("customer_id").alias("probe_id"),
        F.col("name").alias("probe_name"),
        "country_n",
        "postcode_n",
        partner_len.alias("len"),
        F.col("p.seg").alias("seg"),
        F.col("name").substr(at + 1, length).alias("text"),
    )

    # Of two equally long names, the one with the smaller id looks for the other.
    once = F.when(F.length("probe_name") == F.length("name"), F.col("probe_id") < F.col("customer_id")).otherwise(
        F.col("probe_id") != F.col("customer_id")
    )
    return _close_pairs(probes.join(index, [*PLACE, "len", "seg", "text"]), once, max_distance)


def duplicate_candidates(customers: DataFrame, max_distance: int = 2, crowd: int = 100) -> DataFrame:
    """Pairs of distinct ids whose names are within ``max_distance`` edits in one country and postcode.

    Places with more than ``crowd`` names are searched by segments, with the same result.
    """
    if max_distance != 2:
        raise ValueError("the segment filter is built for distance 2 (three segments)")
    names = _normalised_names(customers)
    crowded = names.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") > crowd).select(*PLACE)
    calm = names.join(crowded, PLACE, "left_anti")
    others = calm.select(F.col("customer_id").alias("probe_id"), F.col("name").alias("probe_name"), *PLACE)
    neighbours = _close_pairs(others.join(calm, PLACE), F.col("probe_id") < F.col("customer_id"), max_distance)
    scored = neighbours.unionByName(_pairs_by_segment(names.join(crowded, PLACE, "left_semi"), max_distance))
    best = scored.groupBy("id_a", "id_b").agg(
        F.min(F.struct("distance", "name_a", "name_b")).alias("b")
    )
    return best.select("id_a", "id_b", "b.name_a", "b.name_b", F.col("b.distance").cast("int").alias("distance"))
