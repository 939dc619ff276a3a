import random

from backoffice.operators.graph import component_labels


def test_long_chain_with_the_smallest_number_at_its_end(spark):
    links = [(i, i + 1) for i in range(2, 150)] + [(150, 1)] + [(1000, 1001), (1001, 1001), (2000, None)]
    random.Random(4).shuffle(links)
    found = dict(component_labels(spark.createDataFrame(links, "left long, right long")).collect())
    assert found == {i: 1 for i in range(2, 151)} | {1001: 1000}
