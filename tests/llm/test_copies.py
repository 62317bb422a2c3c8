import hashlib
from collections import defaultdict

import corpus_pipeline
from metropanel.llm import components, exact, near
from tests.llm.rows import documents, edited, odd_rows, prose, smallest_reachable


def test_equal_texts_keep_their_largest_id(spark):
    rows = odd_rows() + [(key, "very frequent") for key in range(2000, 2400)]
    groups = defaultdict(list)
    for key, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(key)
    found = exact.copy_groups(documents(spark, rows), frequent_share=0.1).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((key for key in ids if key is not None), default=None)
    assert sorted(row.text_sha256 for row in found if row.kept) == sorted(groups)
    left = exact.without_copies(documents(spark, rows))
    assert left.count() == len(groups) and left.columns == documents(spark, []).columns


def shingle_set(text: str | None) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [word for word in words if word]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_a_comparison_of_all_sets(spark):
    base = prose(12, 150)
    rows = [(key, text) for key, text in odd_rows() if key is not None]
    for k, text in enumerate(base):
        rows += [(1000 + 20 * k + n, edited(text, n % 5, 7 * k + n)) for n in range(12)]
    rows += [(3000 + k, text) for k, text in enumerate(prose(40, 6))]
    sets = {key: shingle_set(text) for key, text in rows}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(list(sets), links)
    found = near.near_copies(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {key: (len(sets[key]), expected[key]) for key in sets}
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_the_corpus_keeps_one_of_texts_with_four_fifths_in_common(spark):
    rows = []
    for k, text in enumerate(prose(30, 104)):
        # The last 10 of 100 shingles differ: 90 of 110 are shared.
        rows += [(2 * k, text), (2 * k + 1, " ".join([*text.split(" ")[:-10], *(f"end{n}" for n in range(10))]))]
    a, b = (shingle_set(text) for _, text in rows[:2])
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    assert {row.doc_id for row in corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "").collect()} == set(range(0, 60, 2))
    assert all((1 - share ** near.band_size(share)) ** (64 // near.band_size(share)) < 1e-5 for share in (0.7, 0.8, 0.85, 0.9))


def test_near_copies_of_rows_without_ids_and_of_no_rows(spark):
    rows = [(None, "a b c d e f"), (None, "g h"), (4, "a b c d e f"), (5, None)]
    found = {(row.doc_id, row.n_shingles, row.component_id) for row in near.near_copies(documents(spark, rows)).collect()}
    assert found == {(None, 2, 4), (None, 1, None), (4, 2, 4), (5, 0, 5)}
    assert near.near_copies(documents(spark, [])).count() == 0
    assert exact.copy_groups(documents(spark, [])).count() == 0


def test_large_neighbourhoods_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_ROWS", 7)
    text = prose(1, 300)[0]
    rows = [(k, edited(text, 1, k)) for k in range(1, 60)]
    found = near.near_copies(documents(spark, rows)).collect()
    assert {row.component_id for row in found} == {1}


def test_members_far_from_all_pivots_are_still_linked(spark, monkeypatch):
    """A chain of texts in one neighbourhood, each linked with the next ones only, beside a tight group."""
    monkeypatch.setattr(near, "BLOCK_ROWS", 5)
    monkeypatch.setattr(near, "PIVOTS", 2)
    words = prose(1, 700)[0].split(" ")
    rows = [(k, " ".join(words[10 * k : 10 * k + 200])) for k in range(50)]
    rows += [(100 + k, edited(" ".join(words[:200]), 1, 3 * k)) for k in range(30)]
    rows += [(200, " ".join(words[300:500:2]))]
    sets = {key: shingle_set(text) for key, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    texts = documents(spark, rows).selectExpr("doc_id AS id", "text")
    members = texts.selectExpr("id", "bigint(0) AS root", "bigint(length(text)) AS bytes")
    found = [(row.node, row.near) for row in near._confirmed(texts, members, 85).collect()]
    assert smallest_reachable(list(sets), found) == smallest_reachable(list(sets), links)


def test_one_of_near_copies_without_ids_stays(spark):
    text = prose(1, 300)[0]
    rows = [(None, edited(text, 1, k)) for k in range(3)] + [(None, "another text"), (7, prose(2, 50)[1]), (None, None)]
    left = near.without_near_copies(documents(spark, rows))
    assert left.columns == documents(spark, []).columns
    assert sorted(len((row.text or "").split()) > 200 for row in left.collect()) == [False, False, False, True]


def test_components_take_no_step_once_all_links_lead_to_roots(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "checkpoint", lambda df: stored.append(df) or df.checkpoint())
    links = spark.createDataFrame([(5, 1), (7, 1), (1, 5), (9, 8), (4, 4), (None, 1)], "node bigint, near bigint")
    assert sorted(map(tuple, components.components(links).collect())) == [(5, 1), (7, 1), (9, 8)]
    assert len(stored) == 1


def test_components_of_long_chains_and_hubs(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    hub = [(99, k) for k in range(10, 40)]
    found = components.components(spark.createDataFrame(chain + hub, "node bigint, near bigint")).collect()
    expected = [(k, 100) for k in range(101, 161)] + [(k, 10) for k in [*range(11, 40), 99]]
    assert sorted(map(tuple, found)) == sorted(expected)
