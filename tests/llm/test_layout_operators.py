"""Packing, shards, page texts and archives."""

import os
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hydrospark.llm.html_text import extract_main_text, fit_content_model, main_text
from hydrospark.llm.labelled_pages import labelled_pages
from hydrospark.llm.packing import packed_documents, plan_slots
from hydrospark.llm.sharding import load_slot_map, save_slot_map, shard_documents, slot_map
from hydrospark.llm.warc import damaged_records, read_warc, write_warc
from hydrospark.session import shared_dir
from tests.llm.conftest import ODD

FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")
def test_packed_tokens_are_those_of_the_tokenizer(odd_docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = packed_documents(odd_docs, f"{FOLDER}/byte_bpe_50k.tiktoken", capacity=100).collect()
    expected = []
    for doc_id, text in ODD:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range((len(ids) - 1) % 100 + 1, len(ids) + 1, 100)]
        for start, end in zip(cuts, cuts[1:]):
            expected.append((doc_id, start, end - start, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[start:end]))))
    assert sorted(((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        assert [at for at, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert packed_documents(no_docs, f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0


def test_plan_gives_each_rank_one_slot():
    counts = {1: 50, 3: 17, 40: 9, 61: 5, 99: 2, 100: 3}
    runs = plan_slots(counts, 100)
    for length, n in counts.items():
        ranks = [rank for run in runs if run[0] == length for rank in range(run[1], run[2])]
        assert ranks == list(range(n))
    filled = {first + k // each for _, start, end, first, each, _ in runs for k in range(end - start)}
    assert len(filled) == 3 + 2 + 5 + 5


def test_shards_are_even_and_gapless(odd_docs, no_docs):
    rows = shard_documents(odd_docs, 3)[0].collect()
    assert sorted(r.size for r in rows) == sorted(len((text or "").encode()) + 1 for _, text in ODD)
    for shard in range(3):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert shard_documents(no_docs, 3)[0].count() == 0


def test_more_shards_move_few_slots(spark):
    sizes = spark.range(400).select(F.col("id").alias("virtual_slot"), (F.col("id") % 7 + 50).alias("bytes"))
    old = slot_map(sizes, 4)
    new = slot_map(sizes, 5, old)
    moved = new.join(old.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot").where("shard != old")
    # The new shard gets its share; a few slots fill what gaps the others have.
    assert new.first().version == 2 and moved.count() <= 400 / 5 + 2 * 4 and moved.where("shard != 4").count() <= 2 * 4
    loads = [r.total for r in new.groupBy("shard").agg(F.sum("bytes").alias("total")).collect()]
    assert len(loads) == 5 and max(loads) - min(loads) <= 2 * 56


def test_kept_map_is_edited_for_a_ninth_shard(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    folder = shared_dir(spark, "slot-maps")
    save_slot_map(shard_documents(docs, 8)[1], folder)
    rows, plan = shard_documents(docs, 9, load_slot_map(spark, folder))
    save_slot_map(plan, folder)
    first, last = ({r.virtual_slot: r for r in load_slot_map(spark, folder, v).collect()} for v in (1, None))
    assert load_slot_map(spark, folder).first().version == 2 and first.keys() == last.keys()
    moved = sum(r.bytes for slot, r in last.items() if first[slot].shard != r.shard)
    # The ninth shard takes its share of bytes, and hardly any others move.
    assert moved <= 1.1 * sum(r.bytes for r in last.values()) / 9
    sizes = [r.total for r in rows.groupBy("shard").agg(F.sum("size").alias("total")).collect()]
    assert len(sizes) == 9 and max(sizes) - min(sizes) <= 2 * 50 * 3


def test_main_text_of_unseen_pages(spark):
    model = fit_content_model(labelled_pages(spark))
    html = ("<html><head><title>x</title><script>a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p><b>First\n  line<br>goes on<p>Short.</article>"
            "<section class='comments'><p>Nice one</p></section><footer>&copy; me")
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (None, "u", "<article><p>" + "long " * 50_000), (4, "u", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("other"))
    texts = {r.page_id: r.text for r in extract_main_text(pages, model).collect()}
    assert texts[1] == "A & B\nFirst line goes on\nShort."
    assert texts[2] == texts[3] == texts[4] == "" and len(texts[None]) == 249_999
    assert extract_main_text(pages.limit(0), model).count() == 0


def test_all_parts_of_an_article_are_kept(spark):
    model = fit_content_model(labelled_pages(spark))
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'
    parts = {
        "<ul><li>One</li><li>Two</li></ul><h3>Title</h3>": "One\nTwo\nTitle", "<ol><li>One<ul><li>Two</li></ul></li></ol>": "One\nTwo",
        **{f"<h{n}>Title</h{n}><p>Text.</p>": "Title\nText." for n in range(2, 7)},
        "<table><caption>Ships</caption><thead><tr><th>Year</th></tr></thead><tbody><tr><td>1900</td></tr></tbody></table>": "Ships\nYear\n1900",
        "<table><tr><th>Year</th><td>1900</td></tr></table>": "Year\n1900", "<dl><dt>Bow</dt><dd>Front</dd></dl>": "Bow\nFront",
        "<figure><img src=a><figcaption>A ship</figcaption></figure>": "A ship",
        "<p>See <a href=a>this one</a> or <a href=b>that</a>.</p>": "See this one or that.",
        "<section><h2>Outer</h2><section><h3>Inner</h3><p>Text.</p></section></section>": "Outer\nInner\nText.",
    }
    for opened, closed in (("<article>", "</article>"), ("<main>", "</main>"), ("<div class=content>", "</div>")):
        for part, text in parts.items():
            html = (f"<html><head><title>x</title></head><body><nav>{menu}</nav>{opened}{part}{closed}"
                    f"<aside><h3>More</h3>{menu}</aside><footer>{menu}<p>&copy; me</p></footer></body></html>")
            assert main_text(html, model) == text, opened + part
    story = "<h1>Title</h1><p>First.</p><p>Second.</p><ul><li>Third.</li></ul>"
    html = f"<body><div><div class=menu>{menu}</div><div class=story>{story}</div></div>"
    assert main_text(html, model) == "Title\nFirst.\nSecond.\nThird."


@pytest.mark.parametrize("start", ["<body>", "", "<body><noscript><img src=a></noscript>"])
def test_head_without_end_tag_hides_no_text(spark, start):
    model = fit_content_model(labelled_pages(spark))
    head = "<html><head><meta charset=utf-8><title>x</title><noscript><img src=a>Off</noscript><style>p{}</style>\n"
    for article in ("<article><h1>Title</h1><p>Text.</p></article>", "<b>Title</b><p>Text.", "Title<p>Text."):
        assert main_text(head + start + article, model) == "Title\nText."


@pytest.mark.parametrize("broken", ["<![ x]>", "<![foo[x]]>", "<![CDATA[x]]>", "<!x", "<!DOCTYPE [<!x]>", "<?x>", "</>", "<!--x-->"])
def test_malformed_markup_hides_no_text(spark, broken):
    model = fit_content_model(labelled_pages(spark))
    assert main_text(f"<article>{broken if ">" in broken else ""}<p>Before.</p><p>After.</p></article>{broken}", model) == "Before.\nAfter."


def test_random_markup_ends_no_job(spark):
    import random
    pick = random.Random(1)
    parts = ["<", ">", "!", "[", "]", "-", "--", "/", "p", "b", " ", "&", "#", ";", "x=", '"', "'", "<![", "<!", "</", "<?", "CDATA[", "<script>", "<table>", "<td>"]
    model = fit_content_model(labelled_pages(spark))
    for _ in range(3000):
        main_text("".join(pick.choice(parts) for _ in range(pick.randrange(1, 30))), model)


def test_unclosed_tags_take_linear_time(spark):
    import time
    model = fit_content_model(labelled_pages(spark))
    start = time.perf_counter()
    assert len(main_text("<article><p>" + "<b>x" * 100_000, model)) == 100_000
    main_text("<article><table>" + "<td><b><div>x" * 30_000, model)
    assert time.perf_counter() - start < 60  # hours, if each tag looked at all open ones


def archives(spark, first, second):
    copies = []
    for rows in (first, second):
        folder = shared_dir(spark, "archive")
        write_warc(rows, folder, "2025-01-31T12:00:00Z")
        copies.append((folder, read_warc(spark, folder)))
    return copies


def test_each_damaged_record_gives_one_row(spark):
    marker = "a\r\n\r\nWARC/1.0\r\nWARC-Record-ID: <x>\r\n\r\nb"  # a page about archives
    pages = spark.range(0, 3000, 1, 3).select(
        F.when(F.col("id") != 5, F.col("id")).alias("page_id"), F.lit(None).cast("string").alias("url"),
        F.when(F.col("id") == 8, marker).when(F.col("id") % 50 != 0, F.repeat(F.sha2(F.col("id").cast("string"), 256), 8)).alias("html"))
    page = F.col("page_id")
    hurt = F.when(page == 7, F.overlay("html", F.lit("?"), F.lit(99), F.lit(1))).when(page == 1501, F.concat("html", F.lit("?"))).otherwise(F.col("html"))
    missing = {r.id for r in spark.range(3000).where(F.crc32(F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))) % 32 == 0).limit(3).collect()}
    changed = pages.where(~F.coalesce(page.isin(missing | {2999}), F.lit(False))).withColumn("html", hurt)
    (_, whole), (_, damaged) = archives(spark, pages, changed)
    assert whole.count() == 3000 and whole.where("record_id LIKE '<urn:page:8>'").count() == 1
    expected = {f"<urn:page:{i}>" for i in missing | {7, 1501, 2999}}  # some of the missing ones began a range
    assert len(expected) == 6
    for first, second, lost in ((whole, damaged, "second_digest"), (damaged, whole, "first_digest")):
        found = damaged_records(first, second).collect()
        assert {r.record_id for r in found} == expected and len(found) == 6
        assert {r.record_id for r in found if r[lost] is None} == {f"<urn:page:{i}>" for i in missing | {2999}}
    assert damaged_records(whole, whole).count() == 0
    empty = archives(spark, pages.limit(0), pages.limit(0))[0][1]
    assert damaged_records(empty, empty).count() == 0 and damaged_records(whole, empty).count() == 3000


def test_one_changed_byte_that_is_no_text_is_found(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\nContent-Length: 4\r\n\r\ncaf%c\r\n\r\n"
    for name, last in (("a", 0xE9), ("b", 0xE8)):  # Latin-1 letters; neither is UTF-8
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl-1.warc").write_bytes(record % (1, 0xE9) + record % (2, last))
    first, second = (read_warc(spark, str(tmp_path / name), with_content=True) for name in "ab")
    assert [(r.file, r.offset, bytes(r.content)) for r in first.orderBy("offset").collect()] == [("crawl-1.warc", 0, b"caf\xe9"), ("crawl-1.warc", 60, b"caf\xe9")]
    assert [r.record_id for r in damaged_records(first, second).collect()] == ["<2>"]
