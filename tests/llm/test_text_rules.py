"""Page texts, repetition rules, toxicity and secrets."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from larder.llm import html_text, queries, repetition, secret_scan, toxicity
from document_rows import by_id, odd_texts, table


def test_visible_text():
    page = ("<!DOCTYPE html><title>T</title><style>p{}</style><h1>Head &amp; x</h1><p>One <b>bold</b>text<br>next"
            "<p>Two<ol><li>a<li>b</ol><table><tr><th>Name<th>Qty<tr><td>Apples<td>3<tr><td>Kiwis, green<td>12</table>"
            "<div hidden>no</div><span style='display: none'>no</span><pre>a\n   b</pre><script>'</p>'</script>end")
    assert html_text.visible_text(page) == (
        "Head & x\n\nOne boldtext\nnext\n\nTwo\n\n1. a\n2. b\n\nName          Qty\nApples        3\n"
        "Kiwis, green  12\n\na\n   b\n\nend")
    assert html_text.visible_text("a < b </p></table><i>c") == "a < b c"
    assert html_text.visible_text("<div>" * 5000 + "x") == "x"


def test_cells_stand_in_their_columns():
    long = "word " * 30 + "end"
    cases = {
        "<table><caption>Cap<tr><td colspan=2>both of them<td>c<tr><td>a<td>b<td>c</table>":
            "Cap\nboth of them  c\na  b          c",
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>": "a  b  c\n   d  e",
        f"<table><tr><td>{long}<td>1<tr><td>x<td>2</table>": f"{long}\n   1\nx  2",
        f"<table><tr><td>{'n' * 80}<td>1<tr><td>x<td>2</table>": f"{'n' * 80}  1\nx{' ' * 81}2",
        "<table><td>a<br>b<td>c<tr><td><td>d</table>": "a  c\nb\n   d",
        "<table><tr><td>a<td><table><tr><td>b<td>c</table></table>": "a  b  c",
    }
    assert {page: html_text.visible_text(page) for page in cases} == cases


def test_what_browsers_hide_and_number():
    cases = {
        "<dialog>no</dialog><dialog open>yes</dialog>": "yes",
        "<video>no</video><canvas>no</canvas><audio>no</audio>yes": "yes",
        "<ruby>kan<rp>(<rt>ji<rp>)</ruby>": "kanji",
        "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>": "yes",
        "<div hidden style='display:block'>yes</div>": "yes",
        "<ol start=5><li>a<li value=9>b<li>c</ol>": "5. a\n9. b\n10. c",
        "<ul><li>a<ul><li>b<li></ul><li><ol><li>c</ol></ul>d": "- a\n  - b\n- 1. c\n\nd",
        "<head><title>no</title>yes <b>too</b>": "yes too",
        "<pre>a\n<b>  b</b>\n\n c</pre>": "a\n  b\n\n c",
        "yes<a href='cut off": "yes",
    }
    assert {page: html_text.visible_text(page) for page in cases} == cases


def test_deep_and_long_pages_take_little_time():
    began = time.process_time()
    for part in ("<div>x", "<b>x", "<ul><li>x", "<li>", "<p><b>", "<a '>' ", "<a "):
        html_text.visible_text(part * 20_000)
    assert html_text.visible_text("<table><tr><td>x" * 5_000).count("x") == 5_000
    assert time.process_time() - began < 20  # a few seconds; minutes if time grew with the square


def test_every_visible_word_stays_in_order():
    rng = random.Random(5)
    words = iter(range(10**9))

    def page(depth: int) -> tuple[str, list[str]]:
        """A made-up piece of a page, and its visible words."""
        kind = rng.choice(["text", "p", "div", "ul", "table", "hidden", "b", "script"] if depth else ["text"])
        if kind == "text":
            word = f"w{next(words)}"
            return f" {word} ", [word]
        if kind == "script":
            return "<script>'<p>no'</script>", []
        if kind == "p":  # paragraphs hold no blocks; their end tag may be left out
            word = f"w{next(words)}"
            return f"<p>{word}" + rng.choice(["</p>", "<div></div>"]), [word]
        if kind == "table":
            rows = [[f"w{next(words)}" for _ in range(rng.randint(1, 4))] for _ in range(rng.randint(1, 4))]
            end = rng.choice(["</td>", ""])
            return ("<table>" + "".join("<tr>" + "".join(f"<td>{w}{end}" for w in row) for row in rows) + "</table>",
                    sum(rows, []))
        parts = [page(depth - 1) for _ in range(rng.randint(0, 4))]
        if kind == "ul":
            end = rng.choice(["</li>", ""])
            return "<ul>" + "".join(f"<li>{html}{end}" for html, _ in parts) + "</ul>", sum((w for _, w in parts), [])
        html = "".join(html for html, _ in parts)
        if kind == "hidden":
            return f"<div hidden>{html}</div>", []
        return f"<{kind}>{html}</{kind}>", sum((w for _, w in parts), [])

    for _ in range(400):
        html, expected = page(5)
        assert re.findall(r"w\d+", html_text.visible_text(html)) == expected, html


def test_only_hiding_attributes_hide():
    shown = ("title='The hidden costs'", 'class="menu hidden wide"', "data-hidden=1", "title=\"style='display:none'\"",
             "style='color: red' data-style='display: none'", "style='x-display:none'")
    unseen = ("hidden", "class=a HIDDEN=''", "id='x'hidden", "style=display:none", 'style="color: red; visibility : hidden"')
    assert [html_text.visible_text(f"<div {a}>x</div>") for a in shown] == ["x"] * len(shown)
    assert [html_text.visible_text(f"<div {a}>x</div>") for a in unseen] == [""] * len(unseen)


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x")], "page_id long, html string")
    out = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert out == {1: None, 2: "", 3: "x"}
    assert html_text.extract_text(pages.limit(0)).collect() == []
    clashing = html_text.extract_text(pages.selectExpr("*", "7 as text", "8 as Url"))
    assert clashing.columns == ["page_id", "html", "text", "Url"]
    assert clashing.where("page_id = 3").first()["text"] == "x"


def test_repetition_measures(spark):
    texts = odd_texts() + [" ".join(f"w{i}" for i in range(90)) + " \x1c#$ "]
    got = by_id(repetition.judge_repetition(table(spark, texts)))
    for i, text in enumerate(texts, start=1):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines))), text[:40]
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert got[len(texts)]["kept"] and not got[1]["kept"]


def test_long_repeat_is_rejected(spark):
    draw = random.Random(3)
    part = [" ".join(str(draw.random()) for _ in range(100)) for _ in range(6)]
    clean, doubled = " ".join(part), " ".join([*part, part[0], part[1], part[2]][:9])
    got = by_id(repetition.judge_repetition(table(spark, [clean, doubled]), max_longest=150))
    assert got[1]["kept"] and (got[2]["longest_repeat"], got[2]["kept"]) == (300, False)


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    ranks = rows["score"].rank()
    toxic = rows["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.93
    assert rows[toxic]["predicted"].mean() > 0.85 and rows[~toxic]["predicted"].mean() < 0.05


def test_toxicity_of_odd_rows(spark):
    docs = table(spark)
    labelled = docs.select("text", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    got = toxicity.score_toxicity(docs, labelled).collect()
    assert len(got) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in got)
    assert {r["score"] for r in toxicity.score_toxicity(docs, labelled.where("toxic = 0")).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.where("doc_id < 0"), labelled.where("toxic > 5")).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    # The insults and labels are made up for this test.
    draw = random.Random(2)
    insults = ["".join(draw.choices("bdgkmoruz", k=9)) for _ in range(24)]
    plain = [" ".join(draw.choices(["river", "stone", "walks", "night", "table"], k=12)) for _ in range(150)]
    rows = [(f"{a} {word} {b}", 1) for word in insults for a, b in zip(plain[:5], plain[5:])]
    labelled = spark.createDataFrame([*rows, *((text, 0) for text in plain)], "text string, toxic int")
    got = by_id(toxicity.score_toxicity(table(spark, [f"{plain[0]} {word}" for word in insults] + plain[:5]),
                                        labelled, max_labelled=30))
    assert min(got[i]["score"] for i in range(1, 25)) > max(got[i]["score"] for i in range(25, 30))


def test_copies_of_a_labelled_text_leave_room_for_others(spark):
    # The labels are made up for this test.
    texts = spark.createDataFrame([(f"stone river {i}",) for i in range(40)], "text string")
    first, *others = [r["text"] for r in texts.orderBy(F.xxhash64("text")).collect()]
    rows = [(first, 0)] * 60 + [(text + " zorgblat", 1) for text in others] + [(text, 0) for text in others]
    scored = toxicity.score_toxicity(table(spark, [first, first + " zorgblat"]),
                                     spark.createDataFrame(rows, "text string, toxic int"), max_labelled=20)
    got = by_id(scored)
    assert got[1]["score"] < got[2]["score"]


def test_secrets_are_found_and_redacted(spark):
    draw = random.Random(5)
    # The credentials are made up for this test.
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(40)]
    texts = [f'some words api_token = "{k}" and more' if i % 2 else f"mail me at someone@host{i}.example.com or {k[:3]}"
             for i, k in enumerate(keys)]
    docs = table(spark, [*texts, None, "", "plain text"])
    found = secret_scan.find_secrets(docs).where("is_secret").collect()
    assert {(r["doc_id"], r["value"]) for r in found} == {(i + 1, k) for i, k in enumerate(keys) if i % 2}
    clean = by_id(secret_scan.redact_secrets(docs))
    assert clean[2]["text"] == 'some words api_token = "<secret>" and more'
    assert clean[1]["text"] == texts[0] and clean[41]["text"] is None and clean[42]["text"] == ""
    assert secret_scan.find_secrets(docs.where("doc_id < 0")).count() == 0


def test_secrets_of_other_forms(spark):
    # All credentials here are made up for this test.
    draw = random.Random(6)
    block = "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *("".join(draw.choices("abcXYZ0189+/", k=64)) for _ in range(12)),
                       "Zm9v==", "-----END RSA PRIVATE KEY-----"])
    bearer = "".join(draw.choices("abcdefXYZ0189", k=32))
    texts = ["AKIA" + "Q7" * 8, f"Authorization: Bearer {bearer}", f"keep\n{block}\nthis", "password: hunt3r in hunt3rs' words",
             'db_password = "letmein"', "password: please ask", *(f"see host{i}.example.com/page{i}" for i in range(30))]
    clean = by_id(secret_scan.redact_secrets(table(spark, texts)))
    assert [clean[i]["text"] for i in range(1, len(texts) + 1)] == [
        "<secret>", "Authorization: Bearer <secret>", "keep\n<secret>\nthis", "password: <secret> in hunt3rs' words",
        'db_password = "<secret>"', *texts[5:]]


def test_what_only_looks_like_a_secret_stays(spark):
    # All names, addresses and credentials are made up for this test.
    stays = ["password = get_password_from_vault", "api_key=config.settings.production.key1",
             "auth = request.headers.authorization2", "token: https://docs.site.org/guides/tokens/page2"]
    goes = {'password_for_the_main_production_database_server_in_europe = "hunter22"': "hunter22",
            "the_main_production_database_server_of_the_branch_in_europe_password = 'hunter22'": "hunter22"}
    clean = by_id(secret_scan.redact_secrets(table(spark, [*stays, *goes])))
    assert [clean[i]["text"] for i in range(1, 7)] == stays + [t.replace(v, "<secret>") for t, v in goes.items()]


def test_recall_and_precision_on_unseen_findings(spark):
    from larder.llm.secret_examples import labelled_examples
    texts = [before + value + after for value, before, after, _ in labelled_examples(1500, seed=99)]
    labels = [label for *_, label in labelled_examples(1500, seed=99)]
    found = {r["doc_id"] - 1 for r in secret_scan.find_secrets(table(spark, texts)).where("is_secret").collect()}
    hits = sum(labels[i] for i in found)
    assert hits / sum(labels) > 0.9 and hits / len(found) > 0.9


def test_copies_of_a_finding_leave_room_for_others(spark):
    # The findings are made up for this test.
    keys = spark.range(60).select(F.sha1(F.col("id").cast("string")).alias("value"), F.lit("").alias("before"),
                                  F.lit("").alias("after"), F.lit(1.0).alias("label"))
    first = keys.orderBy(F.xxhash64("value", "before")).limit(1)
    hosts = spark.range(60).select(F.format_string("host%d.example.com/page", "id").alias("value"), F.lit("").alias("before"),
                                   F.lit("").alias("after"), F.lit(0.0).alias("label"))
    labelled = keys.unionByName(hosts).unionByName(first.crossJoin(spark.range(200)).drop("id"))
    docs = table(spark, ["see host7.example.com/page now"])
    score = docs.select(secret_scan.scan_column(docs, labelled, max_findings=40)[0]["score"]).first()[0]
    assert score < 0.5
