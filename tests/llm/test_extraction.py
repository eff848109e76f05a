"""Page texts, personal data and credentials. All names, numbers and keys here are made up for the test."""

import random
import re
import time

from cinestat.llm import html, pii, secrets

PAGE = """<html><head><title>T</title><script>x="</p>"</script></head><body><nav><a href=/a>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Big &amp; small</h1><p>First <b>bold</b>
 text here.<p>Second&nbsp;paragraph, which is longer.</article><section id="comments"><p>Nice!</p></section><footer>(c)</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>" + "word " * 400_000)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html.extract(pages).collect()}
    assert found[1] == "Big & small\nFirst bold text here.\nSecond paragraph, which is longer."
    assert found[2] == found[3] == "" and len(found[4]) == 5 * 400_000 - 1


def test_main_text_by_density_alone():
    links = "<ul class='{}'>" + "".join(f"<li><a href='/{i}'>Place {i}</a></li>" for i in range(12)) + "</ul>"
    lines = [f"Paragraph {i} tells " + "a good deal about the matter at hand, " * 6 + "and ends." for i in range(4)]
    story = "<h1>Title</h1>" + "".join(f"<p>{line}</p>" for line in lines)
    advert = "<div class='x9'><p><a href='/buy'>Cheap shoes</a></p><p><a href='/more'>More shoes</a> now</p></div>"
    expected = "\n".join(["Title", *lines])
    pages = [
        f"<body>{links.format('top')}<div class='page'><div class='story'>{story}</div>{advert}</div>{links.format('more')}</body>",
        f"<body>{links.format('top')}{story}{advert}</body>",
        f"<body><article>{links.format('top')}{story}{advert}</article></body>",
    ]
    assert [html.main_text(page) for page in pages] == [expected] * 3
    assert html.main_text(f"<body>Right <b>here</b>: <div>{story}</div></body>") == f"Right here:\n{expected}"


def test_linked_sources_inside_an_article_stay():
    lines = [f"Paragraph {i} tells " + "a good deal about the matter at hand, " * 6 + "and ends." for i in range(5)]
    story = "".join(f"<p>{line}</p>" for line in lines)
    sources = "<p><a href='/r'>Read the full report</a></p><ul><li><a href='/1'>Minutes of the meeting</a></li><li><a href='/2'>Letter of the board</a></li></ul>"
    expected = "\n".join([*lines, "Read the full report", "Minutes of the meeting", "Letter of the board"])
    assert html.main_text(f"<body><ul><li><a href=/>Home</a></li></ul><article>{story}{sources}</article></body>") == expected


def test_time_grows_with_the_page_only(spark):
    n = 50_000
    pages = [
        "<p>start</p>" + "<font>" * n + "end", "<div>" * n + "</b></i>" * n + "end", "<p>start</p>" + "<a " * n, "<p><td>" + "<div>word " * n,
        "<li>x" * n, "</p>" * n + "end", "<b>" * n + "</p>" * n + "end"]
    began = time.monotonic()
    texts = [html.main_text(page) for page in pages]
    assert time.monotonic() - began < 20
    assert texts[0] == "start\nend" and texts[1] == "end" and texts[2] == "start"
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html.extract(empty).count() == 0


def test_strict_spans_equal_the_plain_patterns():
    text = "a@b.c x@@y.z 300.1.2.3 10.0.0.255.7 or 4111 1111 1111 1111, 4111111111111112 +1 (017) 555-7713 é q.r@s-t.uv.w"
    good, failed = pii.strict_spans(text)
    assert {(text[a:b], k) for a, b, k in good} == {
        ("a@b.c", "email"), ("q.r@s-t.uv.w", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (017) 555-7713", "phone")}
    assert ("300.1.2.3", "ip") in {(text[a:b], k) for a, b, k in failed}
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    assert [m.span() for m in plain] == [(a, b) for a, b, k in good if k == "email"]


def test_personal_data_of_odd_rows(spark):
    rows = [(1, "mail a@b.cd or +49 170 1234567 now"), (2, None), (3, ""), (4, "clean words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(docs)
    assert {r.doc_id: [s.kind for s in r.spans if s.base] for r in found.collect()} == {1: ["email", "phone"], 2: [], 3: [], 4: []}
    assert {r.doc_id: r.text for r in pii.redact(docs).collect()}[1] == "mail [EMAIL] or [PHONE] now"
    assert pii.find_personal_data(docs.limit(0)).count() == pii.redact(docs.limit(0)).count() == 0


def test_strict_spans_of_many_made_up_texts():
    chance = random.Random(7)
    parts = ["a@b.c", "@", ".", "x_y%z", "12", "300", ".7", "+49", " ", "-", "(0)", "4111", "1111 ", "é", "@d-e.f.", "10.0.0.1", "0005", "+", "\n"]
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randrange(1, 25)))
        expected = {(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)}
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            expected |= {(*m.span(), "ip")} if all(int(part) <= 255 for part in m[0].split(".")) else set()
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(d) for d in m[0] if d.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            expected |= {(*m.span(), "card")} if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0 else set()
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            expected |= {(*m.span(), "phone")} if 9 <= sum(c.isdigit() for c in m[0]) <= 15 else set()
        assert set(pii.strict_spans(text)[0]) == expected, text


def test_harmless_phrases_are_no_personal_data(spark):
    harmless = ["We met at noon.Then it rained.", "It was sold at amazon.com last year.", "Look at home.page for that.", "See pages 120-134 5678 there."]
    personal = ["You can write to jane at example dot org instead.", "Please call 0170 123 4567 after six."]
    docs = spark.createDataFrame([*enumerate(harmless), *enumerate(personal, 10), (20, "word " * 500_000 + "a@b.cd")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert [len(found[i]) for i in range(4)] == [0] * 4
    assert [[s.kind for s in found[i]] for i in (10, 11, 20)] == [["email"], ["phone"], ["email"]]


def test_redaction_of_rows_with_missing_and_repeated_ids(spark):
    rows = [(None, "mail a@b.cd", 1), (7, "nothing personal here", 2), (7, "a@b.cd is mine", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    assert {r.spans: r.text for r in pii.redact(docs).collect()} == {1: "mail [EMAIL]", 2: rows[1][1], 3: "[EMAIL] is mine", 4: None}


def test_credentials_are_told_from_lookalikes(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(1, f'set token = "{key}" here {key}', "src", 1), (2, f"see commit {key} for it", "src", 2), (3, None, None, None), (4, "", "x", 0), (5, "plain words only", "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    model = secrets.fit(secrets.published_formats(spark))
    assert {r.doc_id: r.is_secret for r in secrets.scan(docs, model).collect()} == {1: True, 2: False}
    clean = secrets.redact(docs, model)
    assert clean.columns == docs.columns and clean.count() == 5
    found = {r.doc_id: r for r in clean.collect()}
    assert found[1].text == 'set token = "[SECRET]" here [SECRET]' and found[1].n_chars == len(found[1].text)
    assert found[2].text == rows[1][1] and found[3].text is None


def test_credentials_are_judged_at_each_place(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    odd = r"a\Eb$1(c[7"  # would break a pattern that does not quote it
    rows = [(1, f'see commit {key} first, then token = "{key}"', "src"), (2, f"{odd} and password={odd} {odd}", "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = {(r.doc_id, r.before) for r in secrets.candidates(docs).collect()}
    assert places == {
        (1, "see commit "), (1, f'{key} first, then token = "'[-40:]), (2, ""), (2, f"{odd} and password="), (2, f"{odd} and password={odd} "[-40:])}
    found = secrets.scan(docs, secrets.fit(secrets.published_formats(spark))).where("doc_id = 1").collect()
    assert [(r.value, r.is_secret) for r in found] == [(key, True)] and found[0].before.endswith('token = "')


def test_credentials_of_long_texts_and_empty_tables(spark):
    def took(n):
        keys = [f"{i:08x}" * 4 + "ab" for i in range(1, n)]
        docs = spark.createDataFrame([(1, " and\n".join(f"token={key}" for key in keys), "src")], "doc_id long, text string, source string")
        began = time.monotonic()
        assert secrets.candidates(docs).select("value").distinct().count() == n - 1
        return time.monotonic() - began

    took(100)
    assert took(16_000) < 10  # each key once searched the whole text
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    model = secrets.fit(secrets.published_formats(spark))
    assert secrets.scan(empty, model).count() == secrets.redact(empty, model).count() == 0


def test_credentials_go_from_rows_without_an_id(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(None, f'token = "{key}"', "src"), (None, f"see commit {key} for it", "src"), (4, f'secret = "{key}"', "src"), (4, f"at commit {key}", "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = secrets.redact(docs, secrets.fit(secrets.published_formats(spark)))
    assert sorted(r.text for r in clean.collect()) == sorted(['token = "[SECRET]"', rows[1][1], 'secret = "[SECRET]"', rows[3][1]])


def test_every_checked_number_is_learnt_from(spark):
    spans = spark.range(30_000).selectExpr("'card' AS kind", "id % 3 = 0 AS base", "id % 3 <> 0 AS failed", "array(double(id % 7)) AS features")
    rows = {(*r.features, r.label): r.times for r in pii.training_rows(spans).collect() if len(r.features) == 1}
    assert len(rows) == 14 and sum(rows.values()) == 30_000
