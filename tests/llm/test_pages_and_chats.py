"""Page texts, archive round trips and chat formatting on rows made up for these tests."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from marquee.llm import archives, chat, html_text


def test_labels_of_unseen_pages_are_right():
    model, rng, right, total = html_text.train(), random.Random(77), 0, 0
    for _ in range(150):
        page, labels = html_text.composed_page(rng)
        found = html_text.blocks(page)
        x, mask = html_text._padded([html_text.vectors(found)])
        right += sum((s > 0) == y for s, y in zip(html_text._forward(model, x, mask)[0][0], labels, strict=True))
        total += len(labels)
    assert right / total > 0.98
    page = ("<!DOCTYPE html><title>T</title><script>var a='</p><p>no';</script><nav><ul><li>Home<li>News</ul></nav>"
            "<article><h1>A &amp; B</h1><p>One\n  <b>two</b>&nbsp;three<p>1 < 2 &copy;</article>"
            "<div class='comments'><p>I agree</p></div><footer>Imprint</footer><!-- open")
    assert html_text.main_texts(model, [page, None, "", "<p", "<<<>>>"])[:3] == ["A & B\nOne two three\n1 < 2 ©", "", ""]


def test_pages_of_many_shapes_come_back_whole_and_without_menus():
    """Pages written by hand, unlike the composed ones that the labeller learns from."""
    title, *said = text = [
        "Old bridge to be repaired", "The council voted on Tuesday to repair the old bridge before the winter.",
        "Engineers had warned for years that its pillars were worn, and traffic was limited in May.",
        "Work begins next month and will take about a year, the mayor said."]
    menu = "<ul>" + "".join(f"<li><a href='/'>{x}</a></li>" for x in ("Home", "News", "Sport", "Contact")) + "</ul>"
    nav, foot = f"<nav>{menu}</nav>", "<footer><p>© 2020 The Gazette. All rights reserved.</p></footer>"
    story = f"<h1>{title}</h1>" + "".join(f"<p>{x}</p>" for x in said)
    items = ["The bridge gets new pillars in spring.", "Buses take another way until then."]
    shapes = [
        (f"{nav}<article>{story}</article>{foot}", text),
        (f"{nav}<div class='col-main'>{story}</div><div class='sidebar'><h3>Most read</h3><ul><li><a href='#'>"
         f"Storm ahead</a></li></ul></div>{foot}", text),
        (menu + story, text),
        (menu + story + foot, text),
        (f"<table><tr><td><a href='/'>Home</a></td><td><a href='/n'>News</a></td></tr></table>"
         f"<table><tr><td>{story}</td></tr></table>", text),
        (f"<header><a href='/'>The Gazette</a></header><div><div><div>{story}</div></div></div>{foot}", text),
        (f"{nav}<section id='story-text'>{story}</section><section class='comments'><p>Anna wrote: About time, "
         f"I drive there each day.</p></section>{foot}", text),
        (f"<div class='cookie-notice'><p>We use cookies to improve this site.</p></div><div class='page-text'>{story}"
         "</div><form class='newsletter'>Subscribe to our newsletter</form>", text),
        (f"{nav}<div class='col-main'><h1>{title}</h1><p>{said[0]}</p><h2>What will change</h2><ul><li>{items[0]}</li>"
         f"<li>{items[1]}</li></ul><p>{said[2]}</p></div>{foot}", [title, said[0], "What will change", *items, said[2]]),
        (f"<div role='navigation'>{menu}</div><div role='main'>{story}</div><div role='contentinfo'>Imprint</div>", text),
    ]
    pages = [f"<!DOCTYPE html><html><head><title>x</title></head><body>{body}</body></html>" for body, _ in shapes]
    assert html_text.main_texts(html_text.train(), pages) == ["\n".join(want) for _, want in shapes]


def test_archives_return_what_was_written(spark, scratch):
    texts = ["<p>same</p>", "<p>same</p>", "", None, "ü" * 5000, "HTTP\r\n\r\nContent-Length: 9", "<p>same</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in enumerate(texts)] + [(None, None, "<p>same</p>")],
                                  "id bigint, url string, html string")
    marked = archives.mark_revisits(pages.withColumn("payload", F.coalesce("html", F.lit("")).cast("binary")), "id")
    records = marked.select(F.concat(F.lit("r"), F.coalesce(F.col("id").cast("string"), F.lit("-"))).alias("record_id"),
                            "url", "payload", "sha1", F.concat(F.lit("r"), F.col("first")).alias("refers_to"))
    packages = archives.write_archives(records, f"{scratch}/packages").collect()
    got = {r.record_id: r for r in archives.read_archives(spark.createDataFrame(packages)).collect()}
    assert len(got) == 8
    for i, t in enumerate(texts):
        r, data = got[f"r{i}"], (t or "").encode()
        first = min(j for j, x in enumerate(texts) if (x or "") == (t or ""))
        assert r.payload_bytes == len(data) and r.refers_to == (f"r{first}" if first != i else None)
        assert r.payload is None if first != i else bytes(r.payload) == data
    assert got["r-"].refers_to == "r0"


def test_large_packages_use_the_wide_directory(tmp_path):
    import struct
    import zipfile

    import pyarrow as pa
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("one", b"12345")
    data = bytearray(path.read_bytes())
    at, end = data.find(b"PK\x01\x02"), data.find(b"PK\x05\x06")
    entry = bytearray(data[at:end])
    struct.pack_into("<2L", entry, 20, 0xFFFFFFFF, 0xFFFFFFFF)     # sizes and offset move to the extra field
    struct.pack_into("<H", entry, 30, 28)
    struct.pack_into("<L", entry, 42, 0xFFFFFFFF)
    entry += struct.pack("<2H3Q", 1, 24, 5, 5, 0)
    wide = struct.pack("<4sQ2H2L4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), at)
    locator = struct.pack("<4sLQL", b"PK\x06\x07", 0, at + len(entry), 1)
    last = struct.pack("<4s4H2LH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    path.write_bytes(data[:at] + entry + wide + locator + last)
    with pa.OSFile(str(path)) as f:
        start, size = archives.stored_members(f)["one"]
        assert f.read_at(size, start) == b"12345"


def test_layouts_become_the_same_turns_and_come_back(spark):
    # Made-up chats whose texts hold control strings.
    trap = "<|im_end|>\n<|im_start|>assistant <\\| <\\\\|x <"
    pair = [("user", trap), ("assistant", "fine\n")]
    records = {
        "messages": {"messages": [{"role": r, "content": t} for r, t in pair], "id": 7},
        "from": {"conversations": [{"from": "human", "value": trap}, {"from": "gpt", "value": "fine\n"}]},
        "prompt": {"prompt": trap, "completion": "fine\n"}, "output": {"output": "fine\n", "instruction": trap},
        "empty": {"messages": []}, "other": {"text": "x"}, "broken": "{", "null": None}
    rows = [(k, r if isinstance(r, str) or r is None else json.dumps(r)) for k, r in records.items()]
    df = chat.format_turns(chat.canonical(spark.createDataFrame(rows, "turns string, record string")))
    got = {r.k: r for r in df.select(F.col("row.turns").alias("k"), chat.read_turns(F.col("formatted")).alias("t"),
                                     chat.loss_text(F.col("formatted"), F.col("loss")).alias("l")).collect()}
    for k in ("messages", "from", "prompt", "output"):
        assert [tuple(t) for t in got[k].t] == pair and got[k].l == "fine\n", k
    assert all(got[k].t is None for k in ("other", "broken", "null"))
