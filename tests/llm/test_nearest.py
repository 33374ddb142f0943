"""Vector search against a full comparison, with odd vectors."""

import numpy as np

from zonecast.llm import nearest


def test_largest_products_equal_a_full_comparison(spark):
    random = np.random.default_rng(5)
    vectors = {i: random.normal(size=8).tolist() for i in range(300)}
    vectors |= {i: vectors[1] for i in range(300, 340)}
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("inf")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = nearest.largest_products(table, table.where("vec_id % 50 = 0")).collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in vectors.items()}
    expected = []
    for query in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert nearest.largest_products(table.where("false"), table).count() == 0
