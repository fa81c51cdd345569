"""Operators on whole tables against brute force and exact round trips, with made-up and odd rows."""

from __future__ import annotations

import random
import time

import pytest
import xxhash
from pyspark.sql import functions as F

from searchlens.llm import near_copies, pages, pseudonyms, shards, warc

DOCS = "doc_id bigint, text string"


def test_masks_leave_out_any_four_bits():
    masks, rng = near_copies.covering_masks(), random.Random(1)
    assert len(masks) == 31
    for _ in range(3000):
        bits = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(mask & bits == 0 for mask in masks)


def test_near_copy_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)  # so that buckets span several blocks
    rng = random.Random(2)
    prints = [rng.getrandbits(63) for _ in range(30)]
    for _ in range(200):
        at = rng.choice(prints)
        for bit in rng.sample(range(63), rng.randint(0, 5)):
            at ^= 1 << bit
        prints.append(at)
    prints = sorted(set(prints))
    roots = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4:
                    roots[b] = min(roots[a], roots[b])
        if all(roots[a] == roots[b] for a in prints for b in prints if (a ^ b).bit_count() <= 4):
            break
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint").repartition(5)
    linked = near_copies.connected(near_copies.link_fingerprints(frame)).collect()
    assert {p: roots[p] for p in prints} == {p: p for p in prints} | {r.node: r.root for r in linked}


def test_one_row_of_each_class_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(1, None), (2, ""), (7, "a b c d e"), (7, "a b c d e"), (3, "A b\tc d  e"), (None, "solo text"), (9, long)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("root", F.lit("own"))
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == ["doc_id", "text", "root"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 9]
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"))
    both = rows.select(*[shards.place(F.col("doc_id"), shards.shard_tree(n)).alias(f"s{n}") for n in (24, 25, 26)])
    assert both.where("s25 != s24 and s25 != 24").count() == 0 and both.where("s26 != s25 and s26 != 25").count() == 0
    sizes = [r["count"] for r in both.groupBy("s24").count().collect()]
    assert len(sizes) == 24 and min(sizes) > 650 and max(sizes) < 1020


def test_slots_are_gapless_with_repeated_and_null_keys(spark):
    rows = spark.createDataFrame([(i % 40,) for i in range(500)] + [(None,)] * 5, "doc_id bigint")
    numbered = shards.number_rows(shards.assign_shards(rows.withColumn("shard", F.lit("own"))), "doc_id")
    for row in numbered.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect():
        assert row.slots == list(range(len(row.slots)))


def test_pseudonyms_keep_format_link_and_surroundings(spark):
    # Invented personal data.
    texts = [
        "Call +1 (017) 555-7713, or +1 (017) 555-7713$1",
        "4417 7442 8035 1547 and 4417744280351547, order 4845168114407320",
        "born 1985-02-28, not 1985-02-30; ip 97.51.17.173. mail a.b34@mail7.example.com",
        None,
        "",
        "no data, version 1.2.3.4.5 of 2024",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("replaced", F.lit("own"))
    new = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert [new[i].replaced for i in range(6)] == [2, 2, 3, 0, 0, 0]
    assert [new[i].text for i in (3, 4, 5)] == texts[3:]
    assert all(len(new[i].text) == len(texts[i]) for i in range(2))
    first, second = new[0].text.removeprefix("Call ").removesuffix("$1").split(", or ")
    assert first == second != "+1 (017) 555-7713" and first.startswith("+1 (")
    spaced, plain = new[1].text.removesuffix(", order 4845168114407320").split(" and ")
    assert spaced.replace(" ", "") == plain
    assert spark.createDataFrame([(plain,)], "c string").select(F.call_function("luhn_check", "c")).first()[0]


def test_cards_beside_other_numbers_are_replaced(spark):
    # Invented personal data; the card numbers are the usual ones for tests.
    card, spaced, short = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005"
    texts = {
        f"{card} 123": 1,
        f"{card} 05/27": 1,
        f"12/26 {card}": 1,
        f"{spaced} 123": 1,
        f"77 {spaced} 05/27": 1,
        f"{short} 1234": 1,
        f"{card} 97.51.17.173": 2,
        f"{short} 05.02.1985": 2,
        f"{card} 5500000000000004 9": 2,
        f"{card} 12ab@mail7.example.com": 2,
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17": 0,
        "7" * 5000 + " 1" * 5000: 0,
    }
    docs = spark.createDataFrame(list(enumerate([*texts, card, spaced, short])), DOCS)
    new = [(r.replaced, r.text) for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    to = dict(zip([card, spaced, short], [text for _, text in new[-3:]]))
    for (text, n), (replaced, got) in zip(texts.items(), new):
        assert replaced == n, text[:80]
        for old, other in to.items():
            assert old != other and old not in got and (other in got) == (old in text)
        assert n or got == text
    assert new[0][1].endswith(" 123") and new[1][1].endswith(" 05/27") and new[2][1].startswith("12/26 ")
    assert "97.51.17.173" not in new[6][1] and "1985" not in new[7][1] and "5500000000000004" not in new[8][1]


def test_other_notations_are_replaced_and_linked(spark):
    # Invented personal data.
    found = ["04/27/1985", "4/27/1985", "27/04/1985", "4/5/1985", "04/05/1985", "4.5.1985", "123 45 6789", "123-45-6789"]
    found += ["4111.1111.1111.1111", "4111 1111 1111 1111", "020 7946 0958", "+44 20 7946 0958", "+1 415 555 0100", "415-555-0100"]
    left = ["5 123 45 6789 7", "1.2.2003.4", "13/13/1985", "1234.1234.1234.1234", "000 12 3456", "0 12 345", "+1 2 3"]
    docs = spark.createDataFrame(list(enumerate(f"<{text}>" for text in found + left)), DOCS)
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    assert [r.replaced for r in rows] == [1] * len(found) + [0] * len(left)
    new = {old: r.text[1:-1] for old, r in zip(found + left, rows)}
    assert all(new[old] != old for old in found) and all(new[old] == old for old in left)

    def digits(text: str) -> str:
        return "".join(filter(str.isdigit, text))

    for one, other in [("123 45 6789", "123-45-6789"), ("4111.1111.1111.1111", "4111 1111 1111 1111")]:
        assert digits(new[one]) == digits(new[other])
    for one, other in [("020 7946 0958", "+44 20 7946 0958"), ("+1 415 555 0100", "415-555-0100")]:
        assert digits(new[one])[-10:] == digits(new[other])[-10:]
    assert [int(n) for n in new["4/5/1985"].split("/")] == [int(n) for n in new["04/05/1985"].split("/")]


def test_month_first_dates_stay_apart_from_day_first_ones(spark):
    days = spark.range(3000).select(F.date_add(F.lit("1980-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    forms = [F.date_format("day", "dd/MM/yyyy"), F.when(F.dayofmonth("day") > 12, F.date_format("day", "MM/dd/yyyy"))]
    texts = days.select(F.explode(F.array(*forms)).alias("text")).where("text is not null").distinct()
    new = pseudonyms.pseudonymise(texts, "key")
    assert new.select("text").distinct().count() == new.where("replaced = 1").count() == texts.count()


def test_a_session_without_a_key_gets_a_random_one(spark):
    spark.conf.unset(pseudonyms.KEY_SETTING)
    key = pseudonyms.secret_key(spark)
    assert len(key) == 64 and key == pseudonyms.secret_key(spark)
    spark.conf.unset(pseudonyms.KEY_SETTING)
    assert key != pseudonyms.secret_key(spark)


def test_digit_permutation_is_one_to_one(spark):
    digits = spark.range(1000).select(F.format_string("%03d", "id").alias("d"))
    mixed = digits.select("d", pseudonyms.permute_digits(F.col("d"), "key").alias("m"))
    assert mixed.select("m").distinct().count() == 1000 and mixed.where("length(m) != 3").count() == 0


def test_archives_give_pages_back(spark, scratch_dir):
    long = "é" * 40_000 + "\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n" + "z"
    rows = [(5, "http://a", long), (5, "http://a", long), (7, "u", long), (None, None, None), (1, "v", ""), (2, "w", "\r\n\r\n")]
    path = f"{scratch_dir}/archive"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    read = sorted(warc.read_archives(spark, path).collect(), key=lambda r: (r.page_id or 0, r.record_type))
    assert [(r.page_id, r.record_type, r.refers_to) for r in read] == [
        (None, "revisit", 1),
        (1, "response", None),
        (2, "response", None),
        (5, "response", None),
        (5, "response", None),
        (7, "revisit", 5),
    ]
    assert [r.payload_bytes for r in read] == [0, 0, 4] + [len(long.encode())] * 3
    assert all(r.payload.decode() == long for r in read[3:5])
    assert all(r.payload_digest == warc.digest_of(long.encode()) for r in read[3:])


def test_page_text_from_markup_and_from_neighbours(spark):
    article = (
        '<body><div class="cookie-notice">We use cookies</div><nav><li>Home</nav><article><h1>T &amp; U</h1>'
        '<p>one<b>two</b>  three<br>four<p>five<div id="comments"><p>nice</div><p>x &lt; y</article><footer>F'
    )
    loose = [(i, f"http://h.example/a/{i}", f"<body><div>Site</div><p>Own {i}<p>Copyright") for i in range(4)]
    rows = [(9, None, None), (10, "http://q.example/", ""), (11, "http://s.example/x", "<p>alone"), (12, "http://h.example/b", article)]
    frame = spark.createDataFrame(loose + rows, "page_id bigint, url string, html string").withColumn("main_text", F.lit("own"))
    got = {r.page_id: r.main_text for r in pages.extract_text(frame).collect()}
    want = {0: "Own 0", 1: "Own 1", 2: "Own 2", 3: "Own 3", 9: "", 10: "", 11: "alone", 12: "T & U onetwo three four five x < y"}
    assert got == want


def test_pages_are_compared_with_their_real_neighbours(spark):
    page = lambda i: f"<p>Site<p>Notice {i // 10}<p>Own {i}"
    rows = [(i, f"http://h.example/{i:03}", page(i)) for i in range(40)]
    rows += [(100 + i, f"http://h.example/000-{i:02}", page(0)) for i in range(30)]  # copies of the first page
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = {r.page_id: r.main_text for r in pages.extract_text(frame).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == {i: f"Own {i % 100 if i < 100 else 0}" for i, *_ in rows}


def test_pages_with_an_article_are_compared_too(spark):
    teaser = "<article><h2>Latest</h2><p>Rain</article>"
    story = lambda i: f"<nav>Home</nav><div>Imprint</div><article><p>Quoted by all<p>A story that is long {i}</article>"
    rows = [
        (1, "http://h.example/a/1", story(1) + teaser),
        (2, "http://h.example/a/2", story(2) + teaser + "<article>Own note</article>"),
        (3, "http://h.example/a/3", story(3)),
        (4, "http://h.example/a/4", "<p>Home<p>Imprint<p>Quoted by all<p>Plain"),  # marks no article
        (5, "http://i.example/a/5", story(5) + teaser),  # without a neighbour
        (None, "http://h.example/a/1", story(1) + teaser),
        (None, None, None),
    ]
    frame = spark.createDataFrame(rows + rows[-2:], "page_id bigint, url string, html string")
    want = [
        (1, "Quoted by all A story that is long 1"),
        (2, "Quoted by all A story that is long 2 Own note"),
        (3, "Quoted by all A story that is long 3"),
        (4, "Quoted by all Plain"),
        (5, "Quoted by all A story that is long 5 Latest Rain"),
        *[(None, "Quoted by all A story that is long 1")] * 2,
        *[(None, "")] * 2,
    ]
    for held in (pages.HELD_BYTES, -1):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(pages, "HELD_BYTES", held)
            got = [(r.page_id, r.main_text) for r in pages.extract_text(frame).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_site_names_around_an_article_do_not_drop_it():
    text = lambda source: " ".join(pages.page_lines(source)["lines"])
    story = "<p>A long enough story</p>"
    related = '<div class="related"><article>Teaser</article></div>'
    assert text(f'<body class="page has-sidebar"><article>{story}</article>{related}') == "A long enough story"
    page = f'<div id="page" class="menu-open"><div id="nav">Home</div><article>{story}<div class="comments"><article>Nice'
    assert text(f"{page}</article></div></article>{related}</div><p>Imprint") == "A long enough story"
    assert text(f'<main class="search"><h1>T</h1><div class="sidebar-right"><article>{story}') == "T A long enough story"
    assert text(f'<div class="has-sidebar"><div class="menu">Home</div>{story}</div>') == "A long enough story"
    for other in ('<article class="comment">Nice</article>', related, "<article></article>", "<aside><article>Ad</article></aside>"):
        assert text(f"<div>{story}</div>{other}") == "A long enough story"


def test_no_record_is_lost_where_files_are_split(spark, scratch_dir):
    rows = spark.range(6000).select(
        F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.lit("x\r\n"), (F.col("id") % 97).cast("int")).alias("html")
    )
    warc.write_archives(rows.coalesce(1), f"{scratch_dir}/archive")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "30001")
    try:
        assert warc.read_archives(spark, f"{scratch_dir}/archive").select("page_id").distinct().count() == 6000
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize(
    "inner, text",
    [
        ('<h2 id="search">Search here</h2>', "Search here"),
        ('<section id="related-work">Earlier</section>', "Earlier"),
        ('<p class="navy">Blue</p>', "Blue"),
        ("<p title=it's>Its</p>", "Its"),
        ('<p title="1>2">More</p>', "More"),
        ('<div class="ad">Buy</div>', ""),
        ('<div class="box share-buttons">Share</div>', ""),
    ],
)
def test_an_article_keeps_text_whose_names_only_look_like_site_parts(inner, text):
    page = f'<nav>Menu</nav><article><p>Start</p>{inner}</article><div class="navy">Other</div>'
    assert pages.page_lines(page)["lines"] == ["Start", text][: 1 + bool(text)]


@pytest.mark.parametrize("broken", ['<p class="a>x', "<a <b ", "<p a='x\" ", "<p =", "<!"])
def test_long_broken_pages_take_little_time(broken):
    start = time.perf_counter()
    pages.page_lines(broken * (1_000_000 // len(broken)))
    assert time.perf_counter() - start < 5


def test_fingerprint_matches_a_plain_version():
    for text in ("", " \n", "One", "one two three", "a b c d", "A b  c\td e f g a b c d é", "x y " * 50 + "z"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_copies.fingerprint(text.encode()) % (1 << 64) == want
