"""Title pairs against a direct count, and clusters of long chains."""

import random

from rewatch.functions.components import connected_components


def test_a_long_chain_is_one_component(spark):
    order = random.Random(2).sample(range(60), 60)
    chain = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101), (101, 101)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {n: 0 for n in range(60)} | {100: 100, 101: 100}
