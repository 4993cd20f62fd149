"""Identity clusters and duplicate candidates checked against brute-force Python answers."""

from __future__ import annotations

import itertools
import re

import pytest

from roastery.operators import identity
from roastery.plans import change_jobs
from roastery.sources.tables import SourceFolder


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _strip(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s)


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, email, phone in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        e = _strip(email.lower()) if email is not None else None
        if e:
            by_key.setdefault("e" + e, []).append(cid)
        if phone is not None:
            d = re.sub(r"[^0-9]", "", phone)
            if len(d) >= 7:
                by_key.setdefault("p" + d, []).append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    out = {}
    for members in comps.values():
        for cid in members:
            out[cid] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, data_root, folder):
    source_dir = f"{data_root}/{folder}"
    rows = [tuple(r) for r in SourceFolder(spark, source_dir).customers.select(
        "customer_id", "email", "phone_number").collect()]
    expected = brute_clusters(rows)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in change_jobs.customer_identity_clusters(spark, source_dir).collect()}
    assert got == expected


def test_long_chain_converges(spark):
    # made-up records for the test: a chain of ids linked alternately by email and phone
    n = 40
    rows = []
    for i in range(n):
        email = f"link{i // 2}@x.test" if i % 2 == 0 else f"link{(i - 1) // 2}@x.test"
        phone = f"555{(i + 1) // 2:07d}" if i % 2 == 1 or i == 0 else f"555{i // 2:07d}"
        rows.append((f"C{i:03d}", email, phone))
    df = spark.createDataFrame(rows, "customer_id string, email string, phone_number string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(df).collect()}
    assert got == brute_clusters(rows)


def test_chain_of_any_order_is_one_cluster(spark):
    # made-up records for the test: 300 ids linked in a row, the smallest next to the largest
    ids = [0, 299, *range(1, 299)]
    rows = [(f"C{c:03d}", f"link{i // 2}@x.test", f"555{(i + 1) // 2:07d}") for i, c in enumerate(ids)]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone_number string")
    assert {(r.cluster_id, r.cluster_size) for r in identity.identity_clusters(df).collect()} == {("C000", 300)}


def _brute_duplicates(rows):
    norm = set()
    for cid, name, country, postcode in rows:
        if cid is None or name is None or country is None or postcode is None:
            continue
        n = re.sub(r"\s+", " ", _strip(name.lower()))
        norm.add((cid, n, _strip(country).lower(), _strip(postcode).lower()))
    best = {}
    for a, b in itertools.combinations(sorted(norm), 2):
        if a[0] == b[0] or a[2:] != b[2:]:
            continue
        x, y = (a, b) if a[0] < b[0] else (b, a)
        d = _lev(x[1], y[1])
        if d <= 2:
            key = (x[0], y[0])
            cand = (d, x[1], y[1])
            if key not in best or cand < best[key]:
                best[key] = cand
    return {k: (v[1], v[2], v[0]) for k, v in best.items()}


def test_duplicates_match_all_pairs(spark, data_root):
    source_dir = f"{data_root}/odd"
    customers = SourceFolder(spark, source_dir).customers
    rows = [tuple(r) for r in customers.select("customer_id", "customer_name", "country", "postcode").collect()]
    expected = _brute_duplicates(rows)
    got = {(r.id_a, r.id_b): (r.name_a, r.name_b, r.distance)
           for r in change_jobs.duplicate_customer_candidates(spark, source_dir).collect()}
    assert got == expected


def test_duplicates_on_made_up_edits(spark):
    # made-up names for the test, with one, two and three edits and a shared postcode block
    rows = [
        ("A1", "Maria Lopez", "Spain", "28001"),
        ("A2", "maria  lopes", "spain ", "28001"),
        ("A3", "Mario Lopesz", "Spain", "28001"),
        ("A4", "Marta Gomez", "Spain", "28001"),
        ("A5", "Maria Lopez", "Spain", "28002"),
        ("A6", "Al", "Spain", "28001"),
        ("A7", "Ali", "Spain", "28001"),
        ("A8", "Bo", "Spain", "28001"),
        ("A9", "Ünal Öz", "Spain", "28001"),
        ("B1", "Unal Oz", "Spain", "28001"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, country string, postcode string")
    got = {(r.id_a, r.id_b): (r.name_a, r.name_b, r.distance) for r in identity.duplicate_candidates(df).collect()}
    assert got == _brute_duplicates(rows)


def test_duplicates_on_random_edits(spark):
    # made-up names for the test: random base names with 0-3 random edits each
    import random

    rnd = random.Random(11)
    letters = "abcdeéfgh "
    rows = []
    for i in range(120):
        base = "".join(rnd.choice(letters) for _ in range(rnd.randrange(1, 12)))
        for j in range(3):
            name = list(base)
            for _ in range(rnd.randrange(4)):
                op = rnd.randrange(3)
                pos = rnd.randrange(len(name) + 1)
                if op == 0:
                    name.insert(pos, rnd.choice(letters))
                elif op == 1 and name:
                    del name[min(pos, len(name) - 1)]
                elif name:
                    name[min(pos, len(name) - 1)] = rnd.choice(letters)
            rows.append((f"R{i:03d}{j}", "".join(name) or "x", "Chile", f"P{i % 7}"))
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, country string, postcode string")
    got = {(r.id_a, r.id_b): (r.name_a, r.name_b, r.distance) for r in identity.duplicate_candidates(df).collect()}
    assert got == _brute_duplicates(rows)


@pytest.mark.parametrize("crowd", [0, 3])
def test_crowded_postcodes_are_searched_by_segments_with_the_same_result(spark, crowd):
    # made-up names for the test: every edit of a few short names, in a crowded and a calm postcode
    import random

    rng = random.Random(5)
    rows = []
    for i in range(120):
        name = list(rng.choice(["ab", "anna", "anna lee", "banana"]))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "n"])
        rows.append((f"C{i:03d}", "".join(name), "Spain", "1" if i % 40 else "2"))
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, country string, postcode string")
    got = {(r.id_a, r.id_b): (r.name_a, r.name_b, r.distance) for r in identity.duplicate_candidates(df, crowd=crowd).collect()}
    assert got == _brute_duplicates(rows)


def test_a_name_is_looked_for_in_twelve_places():
    assert len(identity.SHARED_SEGMENTS) == 12
