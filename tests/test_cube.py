"""Compare cube aggregation against a brute-force reference and check task memory usage."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import bit_get, col, lit

from tallyhouse.operators.cube import cube_with_distinct
from tests.compare import assert_rows


@pytest.mark.parametrize("width", [1, 2, 4])
def test_totals_and_distinct_counts_match_brute_force(spark, width):
    rng = random.Random(width)
    dimensions = list("abcd"[:width])
    users = [None, *[0] * 30, *range(40)]
    rows = [
        (rng.choice(users), n, *rng.choices([None, 0, 1, 2], k=width))
        for n in range(400)
    ]
    cells = defaultdict(list)
    for user, amount, *values in rows:
        for cell in product(*[(value, None) for value in values]):
            cells[cell].append((user, amount))
    expected = [
        (
            *cell,
            sum(amount for _, amount in cell_rows),
            len({user for user, _ in cell_rows}),
        )
        for cell, cell_rows in cells.items()
    ]
    df = spark.createDataFrame(rows, ["user", "amount", *dimensions])
    assert_rows(
        cube_with_distinct(df, dimensions, "user", total=col("amount")), expected
    )
    assert_rows(
        cube_with_distinct(df.limit(0), dimensions, "user", total=col("amount")), []
    )


def test_high_cardinality_cube_has_bounded_memory_and_no_spill(
    spark, settings, task_metrics
):
    settings({"spark.sql.shuffle.partitions": "1"})
    num_users, dimensions = 200_000, list("abcd")
    bit_columns = {name: bit_get("id", lit(bit)) for bit, name in enumerate(dimensions)}
    df = spark.range(num_users, numPartitions=2).withColumns(bit_columns)
    cube_df = cube_with_distinct(df, dimensions, "id", total=lit(1))
    cells = []
    tasks = task_metrics(lambda: cells.extend(cube_df.collect()))
    assert (
        len(cells) == 3**4 and (None, None, None, None, num_users, num_users) in cells
    )
    assert max(task["Peak Execution Memory"] for task in tasks) < 200 * 2**20
    assert not any(task["Disk Bytes Spilled"] for task in tasks)
