import math
import random
from itertools import combinations

from auditlake.plans.share_periods import audit_share_periods, split_series


def best_split(series):
    """The best of all splits, by the stated order of ties."""
    price, found = math.log(sum(n for _, n, _ in series)) / 2, []
    for k in range(len(series)):
        for starts in combinations(range(1, len(series)), k):
            parts = [series[a:b] for a, b in zip((0, *starts), (*starts, len(series)), strict=True)]
            sums = [(p[0][0], p[-1][0], sum(x[1] for x in p), sum(x[2] for x in p)) for p in parts]
            fit = sum(a * math.log(a / n) if a else 0 for *_, n, a in sums) + sum((n - a) * math.log(1 - a / n) if a < n else 0 for *_, n, a in sums)
            found.append((-round(fit - price * k, 7), k, starts, sums))
    return min(found)[3]


def test_equals_the_best_of_all_splits():
    draw = random.Random(1)
    for _ in range(300):
        series = []
        for year in sorted(draw.sample(range(2016, 2024), draw.randint(1, 8))):
            n = draw.choice([1, 2, 5, 40, 1000])
            series.append((year, n, draw.choice([0, n, n // 2, draw.randint(0, n)])))
        assert split_series(series) == best_split(series)


def test_names_the_year_of_a_break_and_none_in_flat_data(spark):
    schema = "fiscal_year int, entities long, audited_entities long"
    flat = spark.createDataFrame([(year, 1000, 30) for year in range(2015, 2025)], schema)
    broken = spark.createDataFrame([("X", 2016, 0, 0)] + [("X", y, 1000, 30 if y < 2020 else 90) for y in range(2017, 2024)], f"emtak string, {schema}")
    rows = sorted((tuple(r) for r in audit_share_periods(flat, broken).collect()), key=str)
    assert rows == [("X", 2017, 2019, 3000, 90, 0.03), ("X", 2020, 2023, 4000, 360, 0.09), (None, 2016, 2023, 8000, 240, 0.03)]
