from storeshift.operators.components import connected_components, link_components


def test_a_chain_of_1000_records(spark):
    # The chain visits the numbers in a mixed order, so that no record is near the smallest.
    order = [i * 387 % 1009 for i in range(1, 1001)]
    chain = [(a, b) for a, b in zip(order, order[1:])] + [(5000, 5001), (5001, 5000), (6000, 6000)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: min(order) for i in order} | {5000: 5000, 5001: 5000}


def test_records_that_share_a_key(spark):
    links = [(i, "hot") for i in range(500, 0, -1)] + [(i, f"k{i // 2}") for i in range(600, 610)] + [(700, "hot"), (700, "k300")]
    found = dict(link_components(spark.createDataFrame(links, "node long, key string")).collect())
    expected = {i: 1 for i in [*range(1, 501), 700, 600, 601]} | {i: i // 2 * 2 for i in range(602, 610)}
    assert found == expected
