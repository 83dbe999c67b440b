"""Web pages and quoting messages."""

import hashlib
from datetime import datetime

import numpy as np
import pytest

from tessera.llm import html_text, quotes, warc
from tessera.llm.html_blocks import page_blocks
from tessera.llm.html_layouts import PageMaker
from tessera.sources.storage import fresh_folder

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def labeller():
    return html_text.fit_labeller()


def test_blocks_of_careless_markup():
    page = '<!-- <p>no</p> --><div class="a>b"><p>One &amp; <b>t</b>wo<br>3<p>F&ouml;ur<script>x("</p>")</script><li>x<li><a href=q>link</a> y</div>tail &copy'
    found = [(b.text, len(b.path), b.link_chars) for b in page_blocks(page)]
    assert found == [("One & two 3", 2, 0), ("Föur", 2, 0), ("x", 2, 0), ("link y", 2, 4), ("tail ©", 0, 0)]
    assert page_blocks("") == []


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <video src=x> b</p><p>c</p>", ["a", "c"]),
        ("<p>a <video>old<div>x</div></video> b</p>", ["a b"]),
        ("<p>a <svg><path></p><p>b <svg></svg> c</p>", ["a", "b c"]),
        ("<audio>x<p>a</p>", ["x", "a"]),
        ("<p>a</p><script>b<p>c</p>", ["a"]),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p>", ["so x=2 holds"]),
        ("<p>&<b>amp;</b> &amp;lt; &l<i>t;</i></p>", ["&amp; &lt; &lt;"]),
    ],
)
def test_unclosed_elements_and_split_references(page, texts):
    assert [block.text for block in page_blocks(page)] == texts


def test_labeller_on_unseen_layouts(labeller):
    maker, right = PageMaker(77), []
    for _ in range(150):
        page, main = maker.page()
        text = set(html_text.main_texts([page], labeller)[0].split("\n"))
        right += [(block.text in text) == (block.text in main) for block in page_blocks(page)]
    assert np.mean(right) > 0.98


def test_article_of_a_page(spark, labeller):
    page = """<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav>
    <div class="ad">Buy   now.</div><article><h1>The  title</h1><p>First &lt;part&gt; of it.</p><p>Second part, a bit longer.</p></article>
    <div id="comments"><p>I do not agree with this at all.</p></div><footer>&copy; example</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], PAGES)
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(pages, labeller).collect()}
    text = "The title\nFirst <part> of it.\nSecond part, a bit longer."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_archive_round_trip(spark):
    big = "é" * 600
    pages = [(1, "u\r\nX: y", big), (2, None, big), (3, "w", "small"), (4, "x", "small"), (5, "y", None), (5, "y", None), (6, "z", big)]
    folder = fresh_folder(spark, "test")
    warc.write_archive(spark.createDataFrame(pages, PAGES), folder)
    rows = warc.read_archive(spark, folder).select("*", warc.header_field("WARC-Type").alias("type"), warc.header_field("WARC-Refers-To").alias("to")).collect()
    assert len(rows) == 7
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    payloads = {i: (html or "").encode() for i, _, html in pages}
    for row in rows:
        page = next(i for i in payloads if f"<urn:page:{i}>\r\n" in row["header"].split("WARC-Refers-To")[0])
        assert bytes(row["payload"]) == payloads[page]
        assert row["payload_digest"] == hashlib.sha1(payloads[page]).hexdigest()
        assert (row["type"], row["to"]) == (("revisit", "<urn:page:6>") if page in (1, 2) else ("response", None))
        stored = b"" if row["type"] == "revisit" else bytes(row["payload"])
        fields, block = parse_record(row["header"].encode() + stored + b"\r\n\r\n")
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys()
        assert datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
        assert block == stored


def parse_record(record):
    """The fields and the block of one archive record, read as the format says."""
    head, rest = record.split(b"\r\n\r\n", 1)
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    assert rest[length:] == b"\r\n\r\n"
    return fields, rest[:length]


def test_damaged_payload_is_noticed(spark):
    folder = fresh_folder(spark, "test")
    warc.write_archive(spark.createDataFrame([(1, "u", "abc")], PAGES), folder)
    spark.sql("select sha2('abc', 256) as digest, cast('abd' as binary) as payload").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, folder).collect()


MAIL = "conv_id long, turn long, role string, text string"


def replies(spark, mail):
    rows = quotes.thread_messages(spark.createDataFrame(mail, MAIL)).collect()
    return {(r["conv_id"], r["turn"]): (r["text"], r["reply_to"], r["thread"], r["depth"]) for r in rows}


def test_messages_without_a_chat_are_kept(spark):
    # made-up mail
    mail = [(None, 0, "ann", "Lunch?"), (None, 1, "bob", "> Lunch?\nYes."), (None, 2, None, None), (None, None, "cat", "Hello."), (1, 0, "ann", "> Yes.\nFine.")]
    assert replies(spark, mail) == {
        (None, 0): ("Lunch?", None, 0, 0),
        (None, 1): ("Yes.", 0, 0, 1),
        (None, 2): ("", None, 2, 0),
        (None, None): ("Hello.", None, None, 0),
        (1, 0): ("Fine.", None, 0, 0),
    }


def test_repeated_answers_are_told_apart(spark):
    # made-up mail
    mail = [(1, 0, "ann", "Hi"), (1, 1, "bob", "> Hi\nok"), (1, 2, "ann", "> ok\nNext?"), (1, 3, "bob", "> Next?\nok"), (1, 4, "ann", "> ok\nfine")]
    mail += [(1, 4, "cat", "ok"), (2, None, "ann", "ok"), (2, 1, "bob", "> ok\nok")]
    rows = quotes.thread_messages(spark.createDataFrame(mail, MAIL)).collect()
    found = {(r["conv_id"], r["turn"], r["role"]): (r["reply_to"], r["thread"], r["depth"]) for r in rows}
    assert found == {
        (1, 0, "ann"): (None, 0, 0),
        (1, 1, "bob"): (0, 0, 1),
        (1, 2, "ann"): (1, 0, 2),
        (1, 3, "bob"): (2, 0, 3),
        (1, 4, "ann"): (3, 0, 4),
        (1, 4, "cat"): (None, 4, 0),
        (2, None, "ann"): (None, None, 0),
        (2, 1, "bob"): (None, None, 1),
    }


def test_nested_quotations_link_where_the_outer_ones_do_not(spark):
    # made-up mail
    mail = [(1, 0, "ann", "Tea?"), (1, 1, "bob", "> Tea?\nNo."), (1, 2, "ann", "> > > Tea?\n> > No.\n> lost\nWhy?"), (1, 3, "bob", "> > Why?\n> Tea?\nSo.")]
    assert replies(spark, mail) == {
        (1, 0): ("Tea?", None, 0, 0),
        (1, 1): ("No.", 0, 0, 1),
        (1, 2): ("Why?", 1, 0, 2),
        (1, 3): ("So.", 0, 0, 1),
    }


def test_replies_follow_quotations(spark):
    # made-up mail
    mail = [
        (1, 0, "ann", "Shall we meet?\n\nFriday suits me."),
        (1, 1, "bob", "Ann wrote:\n> Friday  suits ME.\n\nMe too."),
        (1, 2, "cat", "> Shall we meet?\nWhere?"),
        (1, 3, "ann", "Bob wrote:\n> > Friday suits me.\n> Me too.\nGood.\n> unknown"),
        (1, 3, "ann", "Bob wrote:\n> > Friday suits me.\n> Me too.\nGood.\n> unknown"),
        (2, 0, None, None),
        (2, None, "x", "> Me too."),
    ]
    rows = quotes.thread_messages(spark.createDataFrame(mail, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(((r["conv_id"], r["turn"] or 0, r["text"], r["reply_to"], r["thread"], r["depth"]) for r in rows), key=str) == sorted(
        [
            (1, 0, "Shall we meet?\n\nFriday suits me.", None, 0, 0),
            (1, 1, "Me too.", 0, 0, 1),
            (1, 2, "Where?", 0, 0, 1),
            (1, 3, "Good.", 1, 0, 2),
            (2, 0, "", None, 0, 0),
            (2, 0, "", None, None, 0),
        ],
        key=str,
    )


def test_negative_turns_are_kept(spark):
    mail = [(1, -3, "ann", "Made up?"), (1, -1, "bob", "> Made up?\nYes."), (1, None, "cat", "First.")]
    rows = quotes.thread_messages(spark.createDataFrame(mail, MAIL)).collect()
    assert {(r["role"], r["turn"], r["reply_to"], r["thread"]) for r in rows} == {("ann", -3, None, -3), ("bob", -1, -3, -3), ("cat", None, None, None)}
