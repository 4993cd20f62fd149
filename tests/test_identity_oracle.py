"""Identity jobs agree with all-pairs and recursive SQL on small tables."""

from __future__ import annotations

import pytest

from roastery.operators import identity_sql as sql
from roastery.plans import change_jobs
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,statement",
    [
        (change_jobs.duplicate_customer_candidates, sql.DUPLICATE_CUSTOMER_CANDIDATES_SQL),
        (change_jobs.customer_identity_clusters, sql.CUSTOMER_IDENTITY_CLUSTERS_SQL),
        (change_jobs.customer_master_records, sql.CUSTOMER_MASTER_RECORDS_SQL),
    ],
    ids=["duplicates", "clusters", "masters"],
)
def test_identity_matches_sql(spark, data_root, folder, job, statement):
    source_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source_dir), source_dir, statement)
