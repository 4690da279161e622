"""Marts read from the stored (bucketed, batch-loaded) vault equal marts computed from the
snapshot and change stream directly."""

import os

from tessera import jobs
from tessera.plans import history, marts


def test_marts_from_stored_and_computed_vault_agree(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    stored = jobs.loaded_vault(spark, folder)
    computed = jobs.computed_vault(spark, folder)
    for build in (marts.purchase_analytics, marts.warehouse_delivery,
                  history.current_order_state, history.order_status_runs):
        a = sorted(tuple(r) for r in build(stored).collect())
        b = sorted(tuple(r) for r in build(computed).collect())
        assert a == b, build.__name__
