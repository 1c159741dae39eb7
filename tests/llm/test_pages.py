"""Operators on web pages; all pages are made up for the tests."""

import base64
import hashlib
import io
import tracemalloc

from inkdex.llm import tag_paths, warc_chunks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="top"><h2>Site</h2></header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- <p>no</p> -->
<div class="ad">Buy, now.</div><article><h1>Title</h1><p><b>First&nbsp;&amp; more.<br><p>Second
 line.</p><div class="comments"><p>Nice, thanks.</p></div></article><form><input name=q><p>Ask</p></form><footer>&copy; x</footer>"""


def pages(spark, bodies):
    return spark.createDataFrame([(i, f"http://x/{i}", h, "extra") for i, h in enumerate(bodies)],
                                 "page_id long, url string, html string, archive string")


def test_main_text_of_a_marked_article():
    assert tag_paths.main_text(PAGE) == "Title\nFirst & more.\nSecond line."


def test_main_text_by_path_ratios():
    text = "A long paragraph, with several sentences. It tells something, at length, and ends here."
    html = f"<body><div><a href=1>One</a> <a href=2>Two</a></div><section><h1>Head</h1>{f'<p>{text}</p>' * 3}</section>"
    assert tag_paths.main_text(html).split("\n")[-3:] == [text] * 3
    assert "One" not in tag_paths.main_text(html)


def test_short_blocks_of_an_unmarked_article_stay():
    text = ("A long paragraph, with several sentences. It tells something, at length, and ends here. " * 6).strip()
    items = [f"Item {i} of a list between the paragraphs" for i in range(10)]
    menu = f"<div><ul>{'<li><a href=/x>Another page of this site</a>' * 90}</ul></div><div><span>Log in</span></div>"
    body = f"<h1>Head</h1><p>{text}</p><ul>{''.join(f'<li>{i}</li>' for i in items)}</ul><p>{text}</p><table><tr><td>7</table><p>{text}</p>"
    for article in (f"<div>{body}</div>", f"<div><div>{body}</div></div>"):
        assert (tag_paths.main_text(f"<body>{menu}<div>Top</div>{article}</body>").split("\n")[-15:]
                == ["Head", text, *items, text, "7", text])
        assert "Log in" not in tag_paths.main_text(f"<body>{menu}<div>Top</div>{article}</body>")
    long = f"<div><pre>{text * 40}</pre><p>{text}</p><ul><li>Short</ul></div>"
    assert tag_paths.main_text(f"<body>{menu}{long}</body>").split("\n")[-2:] == [text, "Short"]


def test_wrappers_named_like_clutter_keep_their_article():
    text = "A long paragraph, with several sentences. It tells something, at length, and ends here."
    side = '<div class="sidebar"><p>Aside, short.</p></div>'
    for page in (f'<div class="content-sidebar-wrap"><main><p>{text}</p></main>{side}</div>',
                 f'<div id="search-page"><article class="post tag-social"><p>{text}</p></article>{side}</div>',
                 f'<div class="widget-layout"><p>{text}</p>{side}</div>',
                 f'<form id="page"><div><p>{text}</p></div>{side}</form>'):
        assert tag_paths.main_text(f"<body>{page}</body>") == text


def test_comments_and_teasers_stay_out():
    text = "A long paragraph, with several sentences. It tells something, at length, and ends here."
    talk = f'<div id="comments">{f"<article class=comment-body><p>Well, {text}</p></article>" * 3}</div>'
    teaser = '<div class="related"><article><p>Read on, here.</p></article></div>'
    assert tag_paths.main_text(f"<body><article><p>{text}</p></article>{teaser}{talk}</body>") == text
    assert tag_paths.main_text(f"<body><div><p>{text}</p></div>{talk}</body>") == text
    assert tag_paths.main_text(f"<body><p>{text} <span class=ad>Buy.</span></p></body>") == text


def test_path_scores_choose_the_content_of_marked_pages():
    text = "A long paragraph, with several sentences. It tells something, at length, and ends here. " * 4
    rows = [text.strip()] * 6
    body = "".join(f"<p>{r}</p>" for r in rows)
    # Marked wrongly: a teaser is the page's only article, the text stands elsewhere.
    teaser = "<div><section><article><p>Read on</p></article></section><section><div>x</div></section></div>"
    assert tag_paths.main_text(f"<body>{teaser}<div>Top</div><div>{body}</div></body>").split("\n")[-6:] == rows
    # Marked rightly: a paragraph of the same kind outside the article stays out.
    page = f"<body><div><p>Sold here, today. Come and see.</p></div><div>.</div><article><h1>Head</h1>{body}</article></body>"
    assert tag_paths.main_text(page).split("\n") == ["Head", *rows]


def test_sources_of_an_article_stay():
    text = "A long paragraph, with several sentences. It tells something, at length, and ends here."
    links = "".join(f"<li><a href=/{i}><b><i><u>Source number {i}</u></i></b></a></li>" for i in range(9))
    page = f"<body><div><ul>{links}</ul></div><article><p>{text}</p><p>{text}</p><ul>{links}</ul></article></body>"
    assert tag_paths.main_text(page).split("\n") == [text, text, *(f"Source number {i}" for i in range(9))]


def test_broken_pages_take_time_and_memory_in_proportion():
    def peak(page: str) -> int:
        tracemalloc.start()
        assert tag_paths.main_text(page).endswith("x")
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return top

    for part in ("<div>", "</b>", "<b>", "<u><div>"):
        small, large = peak(f"<i>{part * 2000}x"), peak(f"<i>{part * 20_000}x")
        assert large < 15 * small + 1_000_000


def test_odd_pages(spark):
    bodies = [None, "", "plain text", "<p>open <b>tags", "<<p>>x", "<p class='a>b</p>", "<script>x", PAGE, PAGE]
    rows = {r.page_id: r for r in tag_paths.extract_text(pages(spark, bodies)).collect()}
    assert len(rows) == len(bodies) and rows[0].text == rows[1].text == rows[6].text == ""
    assert rows[2].text == "plain text" and rows[3].text == "open tags" and rows[7].text == rows[8].text
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_archives_round_trip(spark, tmp_path):
    long = "long é\r\n\r\nWARC/1.1\r\n" * 20_000
    bodies = [None, "", "a", long, "a", long, "b\r\n\r\n"]
    rows = {r.page_id: r for r in warc_chunks.archived_pages(pages(spark, bodies), str(tmp_path / "warc")).collect()}
    assert len(rows) == len(bodies)
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        first = next(j for j, b in enumerate(bodies) if (b or "") == (body or ""))
        assert rows[i].payload_bytes == len(raw)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))
    assert warc_chunks.archived_pages(pages(spark, ["x"]).limit(0), str(tmp_path / "none")).count() == 0


def test_chunks_carry_their_digests():
    file, raw = io.BytesIO(), bytes(range(256)) * 1000
    warc_chunks.write_record(file, 7, "http://x", memoryview(raw), None, "2024-01-01T00:00:00Z")
    warc_chunks.write_record(file, 8, "http://y", memoryview(b""), None, "2024-01-01T00:00:00Z")
    file.seek(0)
    rows = list(warc_chunks.chunk_rows(file))
    own = [r for r in rows if r[0] == "urn:page:7"]
    assert b"".join(r[7] for r in own) == raw and [r[6] for r in own] == list(range(4)) and len(rows) == 5
    assert all(r[9] == base64.b32encode(hashlib.sha1(raw[:r[8]]).digest()).decode() for r in own)
    assert [r[10] for r in own] == [False, False, False, True]
