"""Main text and web archives of small invented pages."""

import hashlib
import time

from weatherloom.llm import page_text, warc

SHELL = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=x>Home"
         "</a></nav>{}<footer>&copy; {}</footer></body></html>")


def pages_of(spark, n=60):
    story = ("<article><h1>Title {0}</h1><p>The river turns home, and it is late.<br>Birds &amp; "
             "stones wait.<p>Nothing else happened on day {0}, they say.</article>")
    rows = [(i, f"u{i}", SHELL.format(story.format(i), i), "x") for i in range(n)]
    rows += [(100, None, None, "x"), (101, "u", "", "x"), (102, "u", "plain  text", "x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string")


def test_main_text_leaves_out_furniture(spark):
    pages = pages_of(spark)
    trees = page_text.train(pages)
    got = {r["page_id"]: r["text"] for r in page_text.with_main_text(pages, trees).collect()}
    assert got[7] == ("Title 7\n\nThe river turns home, and it is late. Birds & stones wait.\n\n"
                      "Nothing else happened on day 7, they say.")
    assert (got[100], got[101], got[102]) == ("", "", "plain text")


def test_main_text_in_elements_with_mixed_names(spark):
    trees = page_text.train(pages_of(spark))
    text = "The river turns home, and it is late.<br>Birds and stones wait, they say.<br>" * 3
    want = " ".join(text.replace("<br>", " ").split())
    for names in ("post-content no-sidebar", "article tag-social"):
        page = SHELL.format(f'<div class="{names}">{text}</div>', 1)
        assert page_text.main_text(page, trees) == want
    side = SHELL.format(f'<div class="sidebar">{text}</div>', 1)
    assert page_text.main_text(side, trees) == ""


def test_furniture_stays_out_however_much_text_it_holds(spark):
    trees = page_text.train(pages_of(spark))
    story = "<p>The river turns home, and it is late.</p><p>Birds and stones wait, they say.</p>" * 3
    talk = "<p>I liked this one very much, thank you, and so did my aunt.</p>"
    want = page_text.main_text(SHELL.format(f"<article>{story}</article>", 1), trees)
    assert want.count("river") == 3
    for opening in ('section id="comments"', "aside", "footer", 'div class="sidebar"',
                    'div class="article-comments"', 'div class="related-content"',
                    'div class="sidebar-content"', 'div class="ad-content"',
                    'article class="comment"'):
        for count in (1, 3, 25):
            side = f"<{opening}>{talk * count}</{opening.split()[0]}>"
            for body in (f"<article>{story}</article>{side}", f"{side}<article>{story}</article>",
                         f"<article>{story}{side}</article>"):
                assert page_text.main_text(SHELL.format(body, 1), trees) == want, (opening, count)


def test_a_form_around_the_whole_page_hides_nothing(spark):
    trees = page_text.train(pages_of(spark))
    story = "<article><h1>Title</h1>" + "<p>The river turns home, and it is late." * 3 + "</article>"
    page = SHELL.format(f"<form id=f><div class=widget>{story}</div></form>", 1)
    assert page_text.main_text(page, trees).count("river") == 3


def test_unclosed_tags_are_read_in_time():
    for piece in ("<a ", '<a "', "<a b='", "<![CDATA[", "<!--", "<p", "<script>"):
        start = time.perf_counter()
        page_text.parse(piece * (1_000_000 // len(piece)))
        assert time.perf_counter() - start < 20, piece


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "x" * 2000
    rows = [(1, "u", long), (2, "v w", long), (3, None, long), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", "a\r\n"), (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_archives(warc.choose_originals(pages), f"{scratch}/warc", "2020-01-01T00:00:00Z")
    got = {tuple(r) for r in warc.resolve_revisits(
        warc.read_archives(spark, f"{scratch}/warc")).collect()}
    want = set()
    for page, _, html in rows:
        raw = (html or "").encode()
        again = page in (1, 2)
        want.add((page, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response",
                  3 if again else None))
    assert got == want
