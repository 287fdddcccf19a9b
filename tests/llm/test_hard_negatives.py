"""Hard negatives of small made-up vectors against a search of all pairs."""

import random

import pytest

from pagestream.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def made_up_vectors():
    draw = random.Random(3)
    rows = []
    for i in range(400):
        angle = [draw.choice([0.5, 0.25, -0.5, 0.75]) if i % 3 else 0.25 for _ in range(6)]
        rows.append((i, angle, draw.randrange(3), 0))
    rows[4] = (4, None, 1, 0)
    rows[5] = (5, [0.5, None, 0.5, 0.5, 0.5, 0.5], 1, 0)
    rows[8] = (8, [0.5, float("nan"), 0.5, 0.5, 0.5, 0.5], 1, 0)
    rows[10] = (10, [float("inf")] * 6, 1, 0)
    rows[20] = (20, [0.5] * 6, None, 0)
    rows[30] = (30, [0.1] * 6, 7, 0)
    return rows + [(None, [0.5] * 6, 1, 0)]


def all_pairs(rows, positives, negatives):
    import math
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a in (i for i in whole if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:positives]:
            fits = [i for i in ranked if whole[i][0] != whole[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("numbers", [2_000_000, 60], ids=["one block", "many blocks"])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, numbers):
    for name in ("BLOCK_NUMBERS", "SCORES", "WAITING"):
        monkeypatch.setattr(hard_negatives, name, numbers)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    have = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, have.collect())) == all_pairs(rows, 5, 5)


def test_tables_without_anchors_have_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0


def test_vectors_of_other_lengths_and_repeated_ids(spark):
    vectors = spark.createDataFrame([(1, [1.0, 1.0], 1, 0), (1, [1.0, 1.0], 1, 0), (2, [1.0], 1, 0), (3, [1.0, 0.0, 5.0], 2, 0), (3, [1.0], 2, 0), (4, [], 2, 0)], SCHEMA)
    have = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id = 1")).collect()
    assert sorted(map(tuple, have)) == [(1, 2, 1, 3, 65536, 65536), (1, 2, 2, 3, 65536, 65536)]
