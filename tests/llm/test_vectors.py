"""Vector codes and hard negatives against plain loops over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellermargin.llm import hard_negatives as mining
from sellermargin.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, id string, error int"


def vectors(count: int = 400, size: int = 10) -> list[tuple]:
    """Ids, vectors and labels with equal vectors, ties, missing labels and unusable rows."""
    draw = np.random.default_rng(2)
    points = draw.normal(size=(count, size)).round(1)
    points[50:90] = points[50]
    points[7] = 0
    rows = [(i, p.tolist(), None if i % 11 == 0 else int(i % 3)) for i, p in enumerate(points)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0]]
    return rows + [(1000 + i, vector, 1) for i, vector in enumerate(odd)] + [(None, [1.0] * size, 1)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*row, "x", "y", 1) for row in vectors()], SCHEMA).repartition(3).cache()


def test_nearest_entries_with_ties():
    draw = np.random.default_rng(1)
    for width, spread in ((1, 3), (4, 2), (16, 300)):
        entries, parts = (draw.integers(-spread, spread, (n, width)).astype(float) for n in (100, 700))
        apart = ((parts[:, None] - entries[None]) ** 2).sum(2)
        chosen, error = vector_codes.nearest_entries(parts, entries)
        assert (chosen == apart.argmin(1)).all() and (error == apart.min(1)).all()


@pytest.mark.parametrize("entries", [16, 256, 500])
def test_codes_equal_plain_rounds(table, entries):
    usable = [row for row in vectors() if row[0] is not None and row[0] < 1000]
    # Ten components in four parts: the last part has one component and two zeros.
    whole = np.floor(np.array([np.float32(v) for _, v, _ in usable], float) * 1024)
    parts = np.pad(whole, ((0, 0), (0, 2))).reshape(-1, 4, 3)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for last in [False] * 4 + [True]:
        apart = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        chosen, error = apart.argmin(2), apart.min(2).sum(1)
        for part, entry in [] if last else set(zip(np.tile(range(4), len(parts)).tolist(), chosen.ravel().tolist(), strict=True)):
            books[part, entry] = parts[chosen[:, part] == entry, part].sum(0) // (chosen[:, part] == entry).sum()
    codes, found = vector_codes.compress(table, entries=entries)
    assert (found == books).all()
    digits, by_label = 2 if entries <= 256 else 3, {}
    for (_, _, label), e in zip(usable, error, strict=True):
        by_label[label] = by_label.get(label, 0) + e
    expected = [(i, "".join(f"{c:0{digits}x}" for c in row), e, by_label[label]) for (i, _, label), row, e in zip(usable, chosen.tolist(), error, strict=True)]
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in codes.collect()) == expected


@pytest.mark.parametrize("least_rows", [1 << 13, 50])
def test_hard_negatives_equal_all_pairs(table, monkeypatch, least_rows):
    monkeypatch.setattr(mining, "LEAST_ROWS", least_rows)
    monkeypatch.setattr(mining, "ANCHORS", 3)
    monkeypatch.setattr(mining, "CELL_ROWS", 5)
    usable = [row for row in vectors() if row[0] is not None and row[0] < 1000 and row[2] is not None]
    whole = np.floor(np.array([np.float32(v) for _, v, _ in usable], float) * 256).astype(int)
    expected = []
    for (anchor, _, label), vector in zip(usable, whole, strict=True):
        if anchor % 20:
            continue
        ranked = sorted((-int(s), i, other) for (i, _, other), s in zip(usable, whole @ vector, strict=True) if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            expected += [(anchor, positive, n, other, -score, -s) for n, (s, other, _) in enumerate(inside, 1)]
    found = mining.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 500


def test_clustered_vectors_need_few_cells(monkeypatch):
    monkeypatch.setattr(mining, "CELL_ROWS", 4)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 8)) * 1000
    points = np.floor(np.repeat(centres, 100, 0) + draw.normal(size=(4000, 8)) * 5)
    index = mining.MultiIndex(np.arange(4000), np.zeros(4000), points)
    least = np.partition(points @ points[0], -5)[-5]
    assert sum(end - first for bound, first, end in index.cells(points[0]) if bound >= least) < 800


def test_without_usable_vectors(spark, table):
    for rows in (table.limit(0), table.where("vec_id >= 1000 and vec_id < 1005")):
        codes, _ = vector_codes.compress(rows)
        assert codes.count() == 0
        assert mining.hard_negatives(rows, F.lit(True)).count() == 0
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress(spark.createDataFrame([(1, [1e9], 1)], "vec_id long, embedding array<double>, label int"))
