import numpy as np
import pytest

from metropanel.llm import vectors
from tests.llm.rows import smallest_reachable

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, keys int, links int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)


def test_links_equal_a_comparison_of_all_vectors(spark):
    random = np.random.default_rng(5)
    rows = []
    for centre in random.normal(size=(40, 32)):
        for _ in range(6):
            vector = centre + random.normal(size=32) * random.choice([0.02, 0.05, 0.12])
            rows.append([len(rows) + 1, vector.astype(np.float32).tolist(), int(random.integers(2))])
    rows += [[1000 + k, row[1], row[2]] for k, row in enumerate(rows[:20])]
    usable = list(rows)
    rows += [[2000, None, 1], [2001, [0.0] * 32, 1], [2002, [float("nan")] * 32, 1], [2003, [None] * 32, 1], [2004, rows[0][1], None], [2005, [], 0]]
    found = {row.vec_id: row for row in vectors.near_vectors(table(spark, rows)).collect()}
    assert len(found) == len(rows)

    units = np.array([row[1] for row in usable], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([row[2] for row in usable])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    links = [(usable[a][0], usable[b][0]) for a, b in zip(*np.nonzero(np.triu(linked, 1)))]
    told = sum(row.n_links for row in found.values())
    assert 0.99 * 2 * len(links) <= told <= 2 * len(links)
    roots = smallest_reachable([row[0] for row in rows], links)
    assert np.mean([found[key].component_id == root for key, root in roots.items()]) > 0.99
    assert all(found[key].n_links == 0 and found[key].kept for key in range(2000, 2006))


def test_links_are_found_among_vectors_with_a_strong_mean(spark):
    random = np.random.default_rng(8)
    noise = random.normal(size=(1500, 64)) / 8
    units = noise * 0.48 + np.eye(64)[0]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    assert np.linalg.norm(units.mean(axis=0)) > 0.85
    aside = random.normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    near = 0.981 * units + np.sqrt(1 - 0.981**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    both = np.concatenate([units, near])
    expected = (both @ both.T >= 0.98).sum() - len(both)
    rows = [[k, vector.tolist(), 1] for k, vector in enumerate(both)]
    told = sum(row.n_links for row in vectors.near_vectors(table(spark, rows)).collect())
    assert 0.99 * expected <= told <= expected + 2


def expected_links(rows: list) -> list[tuple[int, int]]:
    cosine = lambda x, y: np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y)
    return [(a[0], b[0]) for k, a in enumerate(rows) for b in rows[:k] if a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.98]


@pytest.mark.parametrize("codes", [256, 4])
def test_rare_lengths_and_vectors_without_codes_are_compared_with_all(spark, monkeypatch, codes):
    """A strong mean needs more than four codes, so none are used then; blocks of seven cut all buckets."""
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 7)
    monkeypatch.setattr(vectors, "MAX_CODES", codes)
    random = np.random.default_rng(2)
    rows = []
    for size, count in ((32, 60), (5, 25), (3, 20)):
        for k in range(count):
            base = np.eye(size)[0] * 3 + random.normal(size=size) * (0.25 if k % 2 else 1)
            rows.append([len(rows), base.tolist(), 1])
    rows.append([900, rows[70][1], 1])
    links = expected_links(rows)
    found = vectors.near_vectors(table(spark, [*rows, rows[0], rows[0]])).collect()
    assert len(found) == len(rows) + 2
    told = {row.vec_id: (row.n_links, row.component_id) for row in found}
    roots = smallest_reachable([row[0] for row in rows], links)
    assert told == {key: (sum(key in link for link in links), root) for key, root in roots.items()}


def test_rows_without_ids_and_no_rows(spark):
    found = vectors.near_vectors(table(spark, [[None, [1.0, 2.0], 1], [None, [5.0, -2.0], 1], [3, [1.0, 2.0], 1]])).collect()
    assert len(found) == 3
    assert vectors.near_vectors(table(spark, [])).count() == 0
