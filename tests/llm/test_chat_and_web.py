"""Chat formatting and web archive derivatives. All messages and pages are made up."""

from __future__ import annotations

import gzip
import zlib

from pyspark.sql import functions as F

from firstsight.llm import chat, web_archive

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_branches_are_ranked_and_read_back(spark):
    said = r"<|end|> <\|end|> <\\|start|> </s>[INST] ok [/INST] [\INST] <<SYS>> <"
    rows = [
        (1, 1, None, "user", said, 0.0), (1, 2, 1, "assistant", said, 1.0), (1, 3, 1, "assistant", "b", 5.0), (1, 4, 3, None, None, None),
        (1, 5, 4, "assistant", "c", 5.0), (2, 7, 99, "user", "", None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0), (3, 3, 1, "user", "x", 1.0),
        (4, 1, 1, "assistant", "self", 1.0), (None, 1, None, "user", "x", 1.0),
    ]
    out = chat.conversations(spark.createDataFrame(rows, MESSAGES)).withColumn("text", chat.formatted(F.col("segments")))
    out = {(r.tree_id, r.rank): r for r in out.select("*", chat.read_back(F.col("text")).alias("turns"), chat.under_loss(F.col("segments")).alias("loss")).collect()}
    turns = {k: [tuple(t) for t in r.turns] for k, r in out.items()}
    assert turns == {
        (1, 1): [("user", said), ("assistant", "b"), ("", ""), ("assistant", "c")],
        (1, 2): [("user", said), ("assistant", said)], (2, 1): [("user", "")], (4, 1): [("assistant", "self")],
    }
    assert out[1, 1].loss == "bc" and out[1, 2].loss == said
    assert chat.conversations(spark.createDataFrame(rows, MESSAGES), best=1).count() == 3


def test_long_threads_and_repeated_turns(spark):
    rows = [(1, i, "user", f"t{i}") for i in range(70)] + [(2, 0, "user", "same")] * 2 + [(2, None, None, None)]
    messages = chat.threaded(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.tree_id: [s.text for s in r.segments[1::3]] for r in chat.conversations(messages).collect()}
    assert found == {1: [f"t{i}" for i in range(70)], 2: ["same", "same", ""]}
    assert chat.conversations(messages.limit(0)).isEmpty()


def test_derivatives_refer_to_their_response(spark):
    page = "<html><head><title>T &amp; U</title><style>x{}</style></head><body><p>One <b>two</b></p>\n<script>no()</script><div>3 &lt; 4</div></body></html>"
    head = "HTTP/1.1 200 OK\r\nContent-Type: {}\r\nServer: s\r\n\r\n"
    rows = [
        ({"WARC-Record-ID": "<urn:a>", "WARC-Target-URI": "http://x.test/", "WARC-Date": "2026-01-01T00:00:00Z"}, (head.format("text/html; charset=utf-8") + page).encode()),
        ({"WARC-Record-ID": "<urn:b>"}, head.format("image/png").encode() + b"\x89PNG"), ({"WARC-Record-ID": "<urn:c>"}, None), (None, b"junk"),
    ]
    out = web_archive.derivatives(spark.createDataFrame(rows, "headers map<string,string>, block binary"))
    found = {(r.response_id, r.type): r for r in out.withColumn("member", web_archive.member("headers", "block")).collect()}
    assert set(found) == {("<urn:a>", "metadata"), ("<urn:a>", "conversion"), ("<urn:b>", "metadata"), ("<urn:c>", "metadata"), ("", "metadata")}
    text = found["<urn:a>", "conversion"]
    assert text.block.decode() == "One two\n3 < 4"
    assert text.headers["WARC-Refers-To"] == "<urn:a>" and text.headers["WARC-Target-URI"] == "http://x.test/"
    assert text.headers["WARC-Source-Payload-Digest"] == web_archive.digest(page.encode())
    about = found["<urn:a>", "metadata"].block.decode()
    assert "http-server: s\r\n" in about and "title: T & U\r\n" in about
    written = gzip.decompress(bytes(text.member)).decode()
    assert written.startswith("WARC/1.1\r\n") and written.endswith("\r\n\r\nOne two\n3 < 4\r\n\r\n")
    assert web_archive.derivatives(out.select("headers", "block").limit(0)).isEmpty()


def test_packed_and_chunked_bodies_are_read(spark):
    # Made-up responses.
    page = "<title>T</title><p>Grüße &amp; more</p>".encode()
    raw = zlib.compressobj(wbits=-15)
    bodies = {
        "gzip": (gzip.compress(page), "Content-Encoding: gzip\r\nContent-Type: text/html"),
        "chunked": (b"5;x=1\r\n" + page[:5] + b"\r\n%x\r\n" % len(page[5:]) + page[5:] + b"\r\n0\r\n\r\n", "Transfer-Encoding: chunked\r\nContent-Type: text/html"),
        "deflate": (raw.compress(page) + raw.flush(), "Content-Encoding: deflate\r\nContent-Type: text/html"),
        "unpacked": (page, "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\nContent-Type: text/html"),
        "plain": ("Grüße & more".encode("latin-1"), "Content-Type: text/plain; charset=latin-1"),
        "unknown": (b"\x01\x02", "Content-Encoding: br\r\nContent-Type: text/html"),
        "image": (b"\x01\x02", "Content-Type: image/png"),
    }
    rows = [({"WARC-Record-ID": name}, f"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n{head}\r\n\r\n".encode() + body)
            for name, (body, head) in bodies.items()]
    found = web_archive.derivatives(spark.createDataFrame(rows, "headers map<string,string>, block binary")).collect()
    texts = {r.response_id: bytes(r.block).decode() for r in found if r.type == "conversion"}
    assert {name: text.splitlines()[-1] for name, text in texts.items()} == dict.fromkeys(["gzip", "chunked", "deflate", "unpacked", "plain"], "Grüße & more")
    about = {r.response_id: bytes(r.block).decode() for r in found if r.type == "metadata"}
    assert about.keys() == bodies.keys()
    for name, text in about.items():
        assert "http-set-cookie: a=1\r\nhttp-set-cookie: b=2\r\n" in text
        assert f"source-payload-digest: {web_archive.digest(bodies[name][0])}" in text
