"""Text that pages of one host share without markup that settles what it is."""

from __future__ import annotations

from tallyworks.llm import main_text


def test_copied_and_quoted_text_stays_and_boilerplate_goes(spark):
    footer = "All rights reserved by the owners of this small example site"
    article = " ".join(f"a{i}" for i in range(40))
    quote = " ".join(f"a{i}" for i in range(10, 25))
    bodies = {1: article, 2: article, 3: f"he said {quote} and left", **{i: " ".join(f"p{i}w{k}" for k in range(20)) for i in range(4, 9)}}
    rows = [(i, f"http://a.example/{i}", f"<div>{body}</div><div>{footer}</div>") for i, body in bodies.items()]
    # Without an address, nothing says that pages belong together; copies alone on a host are no boilerplate.
    rows += [(i, None, f"<div>{article} {i}</div>") for i in (20, 21, 22)] + [(i, f"http://b.example/{i}", f"<div>{article}</div>") for i in (30, 31)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == bodies | {i: f"{article} {i}" for i in (20, 21, 22)} | {30: article, 31: article}


def test_lines_repeated_inside_articles_go_and_articles_stay(spark):
    # Made-up pages: a line of eight words stands somewhere in most articles of a host, without markup of its own.
    line = "read more stories like this every single morning"
    own = {i: [" ".join(f"p{i}w{k}x{part}" for k in range(5 + i)) for part in range(2)] for i in range(12)}
    page = lambda host, i, parts: (i, f"http://{host}.example/{i}", f"<article>{''.join(f'<p>{part}</p>' for part in parts)}</article>")
    rows = [page("a", i, [first, line, second] if i % 4 else [first, second]) for i, (first, second) in own.items()]
    # Near copies and small hosts give no proof that shared words are boilerplate.
    story = " ".join(f"s{k}" for k in range(60))
    rows += [page("b", 100 + i, [story, f"copy {i}"]) for i in range(12)] + [page("c", 200 + i, [*own[i], line]) for i in range(3)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: "\n".join(parts) for i, parts in own.items()} | {100 + i: f"{story}\ncopy {i}" for i in range(12)}
                   | {200 + i: "\n".join([*own[i], line]) for i in range(3)})
