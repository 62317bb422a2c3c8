import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metropanel.llm import licences, lines, mixing, pages, shards
from metropanel.sources.tables import Tables
from tests.llm.rows import documents, odd_rows, prose


def test_shards_have_near_equal_bytes_and_gapless_positions(spark):
    rows = odd_rows() + [(5000 + k, text) for k, text in enumerate(prose(900, 40))] + [(9000 + k, "hot text " * 20) for k in range(500)]
    found = shards.shard(documents(spark, rows)).collect()
    expected = Counter((key, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for key, text in rows)
    assert Counter((row.doc_id, row["size"], row.text_crc32) for row in found) == expected
    positions, loads = defaultdict(list), Counter()
    for row in found:
        positions[row.shard].append(row.position)
        loads[row.shard] += row["size"]
    assert set(loads) == set(range(8)) and max(loads.values()) < 1.05 * min(loads.values())
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())
    together = defaultdict(set)
    for row in found:
        together[row.text_crc32].add(row.shard)
    assert [crc for crc, places in together.items() if len(places) > 1] == [zlib.crc32(b"hot text " * 20)]
    assert len(together[zlib.crc32(b"hot text " * 20)]) <= 4
    assert shards.shard(documents(spark, [])).count() == 0


def test_a_text_with_less_than_a_share_stays_whole(spark):
    rows = [(k, text) for k, text in enumerate(prose(1000, 30))] + [(5000 + k, "copied text " * 10) for k in range(90)]
    total = sum(len(text) + 1 for _, text in rows)
    assert 0.5 < 8 * 90 * 121 / total < 1
    found = shards.shard(documents(spark, rows)).collect()
    assert len({row.shard for row in found if row.doc_id >= 5000}) == 1
    loads = Counter()
    for row in found:
        loads[row.shard] += row["size"]
    assert max(loads.values()) < 1.05 * min(loads.values())


def test_grown_data_keep_most_of_the_stored_slot_map(spark, tmp_path):
    store, rows = Tables(spark, str(tmp_path)), [(k, text) for k, text in enumerate(prose(900, 30))]
    before = {row.doc_id: row.shard for row in shards.shard(documents(spark, rows[:800]), store=store).collect()}
    after = {row.doc_id: row.shard for row in shards.shard(documents(spark, rows), store=store).collect()}
    assert store.read(shards.MAP_TABLE).first().version == 2
    assert sum(after[key] != at for key, at in before.items()) < 0.25 * len(before)


def test_a_new_version_of_the_slot_map_moves_little(spark):
    placed = shards.place(documents(spark, [(k, text) for k, text in enumerate(prose(600, 30))]))
    first = shards.rebalance(placed, None, 8)
    second = shards.rebalance(placed, first, 9)
    both = first.alias("a").join(second.alias("b"), "slot")
    assert both.where("a.shard != b.shard").count() < 0.25 * both.count()
    assert second.select("version").distinct().first().version == 2


def test_lines_of_many_pages_of_a_site_go(spark):
    rows = [(3 * k + 1, f"menu\nstory {k}\n\n menu \nend") for k in range(20)] + [(3 * k + 2, f"menu of b {k}") for k in range(5)] + [(7, None), (10, "")]
    found = {row.doc_id: (row.text, row.lines_dropped) for row in lines.without_boilerplate(documents(spark, rows), F.col("source"), max_share=0.5, min_pages=3).collect()}
    assert found[4] == ("story 1\n", 3)
    assert found[5] == ("menu of b 1", 0)
    assert len(found) == len({key for key, _ in rows})
    assert lines.without_boilerplate(documents(spark, []), F.col("source")).count() == 0


def test_copies_and_chance_repeats_keep_their_lines(spark):
    rows = [(3 * k + 1, f"story {k}\nmenu" + "\nIt rained." * (k < 4)) for k in range(40)]
    rows += [(3 * k + 1, "copied\ntext") for k in range(100, 130)]
    rows += [(3 * k + 2, f"menu\npage {k}") for k in range(6)]
    found = {row.doc_id: row.text for row in lines.without_boilerplate(documents(spark, rows), F.col("source")).collect()}
    assert found[1] == "story 0\nIt rained." and found[301] == "copied\ntext" and found[2] == "page 0"


def test_lines_equal_a_plain_count_on_sites_of_any_size(spark):
    pick = random.Random(5)
    rows = [(3 * k + site, "\n".join(f" line {pick.randrange(3 + k % 40)} " for _ in range(4))) for site, size in ((0, 20), (1, 200), (2, 900)) for k in range(size)]
    pages = defaultdict(set)
    for key, text in rows:
        pages[key % 3].add(tuple(dict.fromkeys(line.strip() for line in text.split("\n"))))
    common = {site: {line for line, n in Counter(line for page in own for line in page).items() if n >= 5 and n > 0.1 * len(own)} for site, own in pages.items()}
    assert all(common.values())
    docs = documents(spark, rows).withColumn("lines_dropped", F.lit("old"))
    for row in lines.without_boilerplate(docs, F.col("source"), max_share=0.1).collect():
        own = dict(rows)[row.doc_id].split("\n")
        left = [line for line in own if line.strip() not in common[row.doc_id % 3]]
        assert (row.text, row.lines_dropped) == ("\n".join(left), len(own) - len(left))


def aims(sizes: dict, weights: dict) -> dict:
    """Share out 1.5 times all words by weight; sources above twice their size stop there."""
    total, found = 1.5 * sum(sizes.values()), {}
    while True:
        left = {s: w for s, w in weights.items() if s not in found}
        rest = total - sum(found.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = {s: 2.0 * sizes[s] for s in left if share[s] > 2 * sizes[s]}
        if not over:
            return found | share
        found |= over


def test_mix_meets_its_targets(spark):
    rows = odd_rows() + [(5000 + k, text) for k, text in enumerate(prose(600, 90))] + [(3 * k + 20_001, text) for k, text in enumerate(prose(300, 200))]
    docs = documents(spark, rows)
    used, _ = mixing.mix_sources(docs)
    found = used.collect()
    assert len(found) == len(rows)
    sizes, taken = Counter(), Counter()
    for row in found:
        assert 0 <= row.taken <= 2 * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    expected = aims(sizes, {"a": 5, "b": 2, None: 1})
    for row in found:
        assert row.source_size == sizes[row.source]
        assert abs(row.target - expected[row.source]) < 1e-6 * row.target
    assert all(abs(taken[s] - expected[s]) <= 0.01 * expected[s] + 128 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7))[0]
    key = lambda row: (row.doc_id or 0, row["size"], row.taken)
    assert sorted(map(key, again.collect())) == sorted(map(key, found))
    written = mixing.mixed_documents(docs)
    assert written.columns == docs.columns
    assert sum(len(row.text.split()) for row in written.where("doc_id >= 5000").collect()) == sum(row.taken for row in found if (row.doc_id or 0) >= 5000)


def test_small_sources_meet_their_targets_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 100)
    sizes = {"big": (64 * 9000, 64 * 10_000.0), "small": (64 * 10, 64 * 20.0), "less": (64 * 3, 64.0), None: (5, 10.0)} | {f"one{k}": (64, 64.0) for k in range(30)}
    aims = spark.createDataFrame([(name, *size) for name, size in sizes.items()], "source string, source_size bigint, target double")
    found = mixing.draw(aims).collect()
    assert Counter(row.source for row in found) == {name: round(target / size * -(-size // 64)) for name, (size, target) in sizes.items()}
    shards = defaultdict(list)
    for row in found:
        shards[row.shard].append(row.position)
    assert len(shards) == 101 and all(sorted(p) == list(range(len(p))) for p in shards.values())
    assert max(map(len, shards.values())) < 110
    assert max(Counter((row.source, row.block) for row in found).values()) == 2


def test_mix_of_no_rows(spark):
    assert mixing.mix_sources(documents(spark, []))[0].count() == 0
    assert mixing.mixed_documents(documents(spark, [(1, None), (2, " ")])).count() == 0


def test_licence_phrases_equal_a_plain_search(spark):
    texts = ["The MIT\n License, the mit license", "smit license", "mit licenses", "Apache-License GENERAL public license", "general public", "license mit license"]
    texts += ["Redistribution and use in source and binary forms, with or without modification, are permitted", "é mit license é"]
    rows = odd_rows() + list(enumerate(texts, 500))
    found = {row.doc_id: row for row in licences.scan_licences(documents(spark, rows)).collect()}
    for key, text in rows:
        if key is None:
            continue
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        row = found[key]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert found[506].labels == "bsd" and found[506].score == 1
    assert licences.scan_licences(documents(spark, [])).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, and more.</p></div>
<article><h1>A  title</h1><p>First &amp; long   paragraph, with <b>bold</b> text, and commas.</p>
<ul><li>one<li>two</ul><p>Last one.</p></article>
<div id="comments"><p>A reader, who has much to say, says it here, at length.</p></div><footer>End</footer></body></html>"""


LONG = "A sentence of the text, long enough to count, is here."


def test_wrappers_named_like_asides_keep_their_article():
    post = f"<div class='post'><p>{LONG}</p><p>{LONG} Again.</p></div>"
    menu = "<nav><a href='/'>Home</a></nav><div class='sidebar'><p>Some words beside the text, for a while.</p></div>"
    expected = f"{LONG}\n{LONG} Again."
    for page in (
        f"<form id='f'>{menu}{post}</form>",
        f"<div class='site has-sidebar'>{menu}{post}</div><footer><p>{LONG}</p></footer>",
        f"<form><div class='site has-sidebar'>{menu}<main>{post}</main></div></form><div><p>{LONG}</p></div>",
        f"<form><article><p>{LONG}</p><p>{LONG} Again.</p></article></form><footer>{LONG * 20}</footer>",
        f"{post}<div id='comments'><p>{LONG * 20}</p></div>",
        f"<article>{post}</article><div class='related'><article>{LONG * 20}</article></div>",
    ):
        assert pages.main_text(page) == expected, page
    assert pages.main_text("<form><p>Short.</p></form>") == "Short."
    assert expected in pages.main_text(f"<div class='has-sidebar'><main>{post}</main></div><div><p>{LONG * 20}</p></div>")


def test_parts_of_an_article_keep_names_that_asides_have_too():
    inside = f"<section class='related-work'><h2>Related work</h2><p>{LONG}</p></section>"
    links = "<div class='related'><a href='/a'>Another long story</a> <a href='/b'>And one more of them</a></div>"
    comments = f"<div class='comments'><p>{LONG * 9}</p></div><div class='ad'><p>{LONG}</p></div>"
    assert pages.main_text(f"<article><p>{LONG}</p>{inside}{links}{comments}</article>") == f"{LONG}\nRelated work\n{LONG}"


@pytest.mark.parametrize("part", ["<div>x", "<div>x</i></b></section>", "<b>x", "<a ", '<a ">" ', "<form><p>Some words that are long enough.</p>", "<p><b>word ", "<"])
def test_time_follows_the_size_of_the_page(part):
    page = "<i><div>" + part * (2_000_000 // len(part)) + "</p>" * 1000
    start = time.process_time()
    pages.main_text(page)
    assert time.process_time() - start < 60


def test_rows_of_a_layout_stay_together():
    row = "<div class='row'><div class='col'><p>{}</p></div></div>"
    texts = [LONG, LONG * 3, "Between.", LONG + " End."]
    page = f"<div class='top'><a href='/'>Home</a></div><div class='content'>{''.join(map(row.format, texts))}</div>"
    assert pages.main_text(page) == "\n".join(texts)


def test_main_text_is_the_article(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>open <b>text"), (5, "<" * 2000), (6, "<div>" * 3000 + "deep" + "</div>" * 3000)]
    table = spark.createDataFrame([(*row, "old") for row in rows], "page_id bigint, html string, text string")
    found = {row.page_id: row.text for row in pages.extract(table).collect()}
    assert found[1] == "A title\nFirst & long paragraph, with bold text, and commas.\none\ntwo\nLast one."
    assert (found[2], found[3], found[4], found[6]) == ("", "", "open text", "deep")
    assert pages.extract(table.limit(0)).count() == 0
