"""Page text, archives and packing: expected texts and exact round trips on invented rows."""

import gzip
import hashlib
import io
import os
import random
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from shoplane.llm import html_text, packing, warc
from shoplane.llm.queries import tokenizer_file


LONG = "A sentence that is long enough to stand as a paragraph of its own in any text."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>", ""),
    ("<nav><a href=x>Home</a></nav><article><h1>Head</h1><p>One\n two<br>three<p>Four &lt;b&gt;</article><footer>f</footer>",
     "Head\nOne two three\nFour <b>"),
    ("<div class='site-header'>Shop</div><div id=main><h1>T</h1><div><p>First long part.<p>Second <i>pa</i>rt.</div></div>"
     "<div class=sidebar><p>More</div><section id=comments><p>Nice post, thanks for writing it!</section>",
     "T\nFirst long part.\nSecond part."),
    ("<main><form>Sign in</form><script>x='<p>'</script><style>p{}</style><p>Text</main>", "Text"),
    (f"<article><h1>Head</h1><p>{LONG}</p><section id=related-work><h2 id=social-impact>Impact</h2><p>Others.</p></section>"
     f"<div class=notice><p>{LONG}</p></div><div class=share>Share this</div></article><div class=ad>{LONG}</div>",
     f"Head\n{LONG}\nImpact\nOthers."),
    (f"<article><h1>Head</h1><p>{LONG}</p><p>{LONG}</p>" + "".join(
        f"<div class='{name}'><p>{LONG}</p></div>" for name in ("comments", "advert-top", "cookie notice", "related", "post-newsletter"))
     + f"<form><p>{LONG}</p></form><article class=comment><p>{LONG}</p></article><p>End.</p></article>", f"Head\n{LONG}\n{LONG}\nEnd."),
    (f"<article><div class='post related-enabled'><p>{LONG}</p></div><form><p>{LONG}</p><p>{LONG}</p></form></article>",
     f"{LONG}\n{LONG}\n{LONG}"),
    ("".join(f"<div><h2>{part}</h2><p>{LONG}</p><p>{LONG}</p></div>" for part in "AB") + f"<div id=comments><p>{LONG}</p><p>{LONG}</p></div>",
     f"A\n{LONG}\n{LONG}\nB\n{LONG}\n{LONG}"),
    (f"<div class=has-sidebar><h1>Head</h1><p>{LONG}</p><section id=related-work><h2 id=comments>More</h2><p>{LONG}</p></section></div>",
     f"Head\n{LONG}\nMore\n{LONG}"),
    ("<body><form id=aspnetForm><div class=menu>Menu</div><div><h1>Head</h1><p>One part.<p>Two parts.</div></form></body>",
     "Head\nOne part.\nTwo parts."),
    ("<form><p>Short.</p></form>", "Short."),
    (f"<article><p>{LONG}</p><ul><li><a href=a>Ada</a><li><a href=b>Bob</a></ul><div>See <a href=c>the whole report</a>.</div>"
     "<table><tr><td><a href=d>Dan</a></table></article>", f"{LONG}\nAda\nBob\nSee the whole report.\nDan"),
    (f"<div><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><h2>Sources</h2>"
     "<ul><li><a href=a>Ada</a><li><a href=b>Bob</a></ul><div>See <a href=c>the whole report</a>.</div></div>",
     f"Head\n{LONG}\n{LONG}\nSources\nAda\nBob\nSee the whole report."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_pages_of_a_table(spark):
    rows = [(1, "u", "<p>Grüße &#x1F600;"), (1, "u", "<p>Grüße &#x1F600;"), (None, None, None), (3, "v", "")]
    pages = spark.createDataFrame([(*r, "x", 5) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    found = sorted(map(tuple, html_text.page_texts(pages).collect()), key=repr)
    assert found == [(1, "u", "Grüße \U0001F600", 7)] * 2 + [(3, "v", "", 0), (None, None, "", 0)]
    assert html_text.page_texts(pages.where("false")).count() == 0


def test_deep_and_long_pages():
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"
    assert len(html_text.main_text("<article><p>" + "word " * 200_000)) == 999_999


def test_archives_give_the_pages_back(spark):
    big = "<p>" + "ü" * 600
    rows = [(1, "http://a/", big), (5, "http://b/ c\n", big), (9, None, big), (2, "u", None), (3, "u", ""), (4, "u", "small"),
            (6, "u", "small"), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 500), (8, "u", "y" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    found = {r.page_id: r for r in warc.read_records(warc.archive_pages(pages)).collect()}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 9, 5: 9}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload is None or found[page_id].payload == payload
    assert warc.read_records(warc.archive_pages(pages.where("false"))).count() == 0


def test_members_of_any_split():
    records = [warc.record(i, "u", os.urandom(i * 7000), "00" * 20, None, "2024-01-01T00:00:00Z") for i in range(40)]
    streams = [gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))]
    for stream in streams:
        out = io.BytesIO()
        index = list(warc.split_members(io.BytesIO(stream), out))
        assert [gzip.decompress(out.getvalue()[a:a + n]) for a, n in index] == records
    with pytest.raises((ValueError, EOFError)):
        list(warc.split_members(io.BytesIO(gzip.compress(b"".join(records)[:-100])), io.BytesIO()))


def test_fullest_is_the_best_sum():
    rng = random.Random(3)
    for _ in range(60):
        counts = dict(Counter(rng.choices(range(3, 30), k=8)))
        room, sums = rng.randrange(5, 80), {0}
        for length in Counter(counts).elements():
            sums |= {s + length for s in sums}
        used = packing.fullest(counts, room)
        assert sum(used) == max(s for s in sums if s <= room)
        assert not Counter(used) - Counter(counts)


def test_packing_places_every_token(spark):
    rng = random.Random(4)
    texts = [None, "", "It's 12!! <|endoftext|> Élan", "word " * 700] + [
        " ".join(rng.choices(["alpha", "Beta,", "gämma", "x1"], k=rng.randrange(90))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, None, 1)], "doc_id long, text string, length int")
    file, capacity = tokenizer_file("word_bpe_49k.json"), 64
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(docs, file, capacity).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) + 1
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == r.piece * capacity and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        assert r.length == capacity or r.start + r.length == len(ids[r.doc_id])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 1
    assert packing.pack(docs.where("false"), file, capacity).count() == 0


def test_archived_payload_digests(spark):
    big = "<p>" + "ü" * 600
    rows = [(i, "u", big if i % 3 else f"{big}{i}") for i in range(40)] + [(None, "u", big), (4, "u", big), (50, "u", None)]
    found = warc.read_records(warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    largest = max(i for i, _, html in rows if html == big and i is not None)
    refers = lambda i, html: largest if html == big and i not in (None, largest) else None
    expected = Counter((i, hashlib.sha1((html or "").encode()).hexdigest(), refers(i, html)) for i, _, html in rows)
    assert Counter((r.page_id, r.payload_digest, r.refers_to) for r in found) == expected
