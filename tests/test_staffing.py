"""Tests for shop connected components on graphs that take many iterations to converge."""

import random
from itertools import pairwise

from tests.compare import assert_same_rows
from tests.records import write_landing_folder, make_sale
from tillwatch.reports.behaviour import shared_staff_shop_groups


def test_long_shuffled_chains_each_form_one_connected_component(spark, tmp_path):
    store_numbers = [f"{number:03}" for number in range(300)]
    random.Random(1).shuffle(store_numbers)
    chains = [store_numbers[:200], store_numbers[200:299], store_numbers[299:]]
    rows = [make_sale(f"regular at {store}", store=store) for store in store_numbers]
    rows += [make_sale(None, store=store) for store in store_numbers]
    for chain in chains:
        rows += [
            make_sale(f"rover {edge}", store=store)
            for edge in pairwise(chain)
            for store in edge
        ]
    assert_same_rows(
        shared_staff_shop_groups(spark, write_landing_folder(tmp_path, rows)),
        [(store, min(c), len(c), 2 * len(c) - 1) for c in chains for store in c],
    )
