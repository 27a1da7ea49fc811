import random
import statistics

from tidewater.operators.quantiles import exact_median


def test_medians_equal_python(spark):
    rng, groups = random.Random(1), {None: [5], "pair": [-3, 10**15], "busy": []}
    groups["busy"] = [rng.choice([rng.randrange(-9, 9), rng.randrange(10**6), -rng.randrange(10**12)]) for _ in range(5001)]
    groups |= {f"g{i}": [rng.randrange(-4, 4) for _ in range(i)] for i in range(1, 9)}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), ("pair", None)]
    found = exact_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()
    assert {r.k: r["median"] for r in found} == {k: statistics.median(v) for k, v in groups.items()}
