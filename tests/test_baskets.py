"""Test frequent itemset mining against a depth-first reference implementation."""

from collections import defaultdict

from tests import by_hand
from tests.compare import assert_rows_equal
from tillhouse import plans


def test_frequent_item_sets(spark, source_dir):
    baskets_by_item = defaultdict(set)
    for row in by_hand.get_current_sales_lines(source_dir):
        baskets_by_item[row["item_id"]].add(row["txn_id"])
    min_support = max(3, len(set().union(*baskets_by_item.values())) / 2000)

    def mine_item_sets(prefix, candidates):
        frequent = [
            (item, baskets)
            for item, baskets in candidates
            if len(baskets) >= min_support
        ]
        for position, (item, baskets) in enumerate(frequent):
            items = [*prefix, str(item)]
            yield ",".join(items), len(items), len(baskets)
            remaining = frequent[position + 1 :]
            yield from mine_item_sets(
                items,
                [
                    (other, baskets & other_baskets)
                    for other, other_baskets in remaining
                ],
            )

    assert_rows_equal(
        plans.frequent_item_sets(spark, source_dir),
        mine_item_sets([], sorted(baskets_by_item.items())),
    )
