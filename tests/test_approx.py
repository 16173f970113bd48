"""Sketch estimates stay within 5% of exact distinct counts, and are exact below 100."""

import pytest

import oracle
from fleetscope.plans import containers, images


@pytest.mark.parametrize(
    "query,name,col",
    [(containers.approx_containers_per_image, "approx_containers_per_image", "containers"),
     (images.approx_hosts_per_image, "approx_hosts_per_image", "hosts")],
)
def test_estimates_within_tolerance(spark, data_dir, query, name, col):
    source = f"{data_dir}/sf0.01"
    _, exact_rows = oracle.duckdb_rows(oracle.reference_sql(name), source)
    exact = dict(exact_rows)
    est = {r[0]: r[1] for r in query(spark, source).collect()}
    assert est.keys() == exact.keys()
    for image, n in exact.items():
        if n < 100:
            assert est[image] == n, image
        else:
            assert abs(est[image] - n) <= 0.05 * n, image
