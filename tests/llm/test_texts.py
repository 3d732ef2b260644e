import random
import re
from collections import Counter

from ledgerlake.llm import language_model, personal_data, quality
from ledgerlake.llm.html_text import extract_text, main_text

from .samples import ODD_TEXTS, documents, passage, vocabulary

# a made-up page with all that surrounds an article
PAGE = """<html><body><header><h1>Site</h1></header><div class="notice">We use cookies, and more. Accept them, please.</div>
<div id=content><div class=post><h2>A &amp; B</h2><p>First part, with <a href=x>a link</a>.<p>Second   part &eacute;.</p></div>
<div class="comments"><p>I, reader, disagree. Very much, indeed, I do.</p></div></div><form>Mail: <input></form><footer>c</footer></body></html>"""


def test_main_text_leaves_out_what_stands_beside_the_article():
    assert main_text(PAGE) == "A & B\nFirst part, with a link.\nSecond part é."
    assert [main_text(x) for x in (None, "", "plain", "<p>a<p>b", "<nav>x</nav>")] == ["", "", "plain", "a\nb", ""]


def test_main_text_stays_within_wrappers_named_like_something_beside_it():
    parts = [f"Part {i} of the story, which goes on for a while, and then ends." for i in range(6)]
    story, beside = "".join(f"<p>{p}</p>" for p in parts), '<div class="sidebar"><p>More to see, here.</p></div><div id="comments"><p>I disagree, very much.</p></div>'
    for start, end in [('<div class="content-sidebar-wrap">', "</div>"), ('<main class="has-sidebar">', "</main>"), ('<article class="post comments-open">', "</article>"), ("<form>", "</form>")]:
        assert main_text(f"<body>{start}<div>{story}</div>{beside}{end}</body>") == "\n".join(parts)
        assert main_text(f"<body>{start}<div>{story}</div>{end}{beside}</body>") == "\n".join(parts)
    long = '<div id="comments">' + "<p>I read all of this, and I disagree, very much.</p>" * 6 + "</div>"
    assert main_text(f"<body><div>{story}</div>{long}</body>") == "\n".join(parts)


def test_main_text_keeps_all_sections_and_what_stands_around_lists():
    parts = [f"Part {i} of the story, which goes on for a while, and then ends." for i in range(8)]
    p = [f"<p>{x}</p>" for x in parts]
    assert main_text(f"<body><div id=s1>{p[0]}{p[1]}</div><div id=s2>{p[2]}</div></body>") == "\n".join(parts[:3])
    items = "".join(f"<li>{x}</li>" for x in parts[1:7])
    assert main_text(f"<body><div>{p[0]}<ul>{items}</ul>{p[7]}</div></body>") == "\n".join(parts)
    assert main_text(f"<body><h1>Title</h1><div class=text>{''.join(p)}</div></body>") == "\n".join(["Title", *parts])


def test_quality_counts_equal_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c a b c a b c", "x\nx\n \nx", passage(random.Random(1), 3000, vocabulary(12))]
    got = {r["doc_id"]: r for r in quality.quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_personal_data_is_found_and_redacted(spark):
    # made-up addresses and numbers
    text = "é a.b@mail.example.com, 10.0.0.300 10.0.0.30 or 4111 1111 1111 1111 and +1 (323) 555-9830."
    docs = documents(spark, [*ODD_TEXTS, text])
    spans = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(docs).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans[len(ODD_TEXTS)]] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (323) 555-9830")]
    assert not any(spans[i] for i in range(len(ODD_TEXTS)))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[len(ODD_TEXTS)] == "é <email>, 10.0.0.300 <ip> or <card> and <phone>."
    assert [clean[i] for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_long_candidates_are_judged_as_a_whole():
    # made-up strings that differ only after their first 200 characters
    plain, key = ("a" * 200 + rest * 300 for rest in ("bc", "b7"))
    (_, _, votes, traits), (_, _, other_votes, other_traits) = (next(personal_data.credential_candidates(x, [])) for x in (plain + "1", key))
    assert (votes[3], traits[2]) == (0, 0) and (other_votes[3], other_traits[2]) == (1, 1)


def test_labelers_find_short_credentials_names_and_addresses(spark):
    # made-up people, places and credentials
    wanted = {
        "Then set password: hunter2 and go on.": [("credential", "hunter2")],
        "Use secret=abc123XYZ for now.": [("credential", "abc123XYZ")],
        "export DB_PASSWORD=s3cr3tPw": [("credential", "s3cr3tPw")],
        "api_key = 'QWHJKDLSPWMXVBNZ'": [("credential", "QWHJKDLSPWMXVBNZ")],
        "Please contact Maria Lopez about it.": [("name", "Maria Lopez")],
        "It was Dr. Okonkwo who called.": [("name", "Okonkwo")],
        "She lives at 12 Old Mill Road, Springfield, IL 62704 now.": [("address", "12 Old Mill Road, Springfield, IL 62704")],
    }
    clean = [
        "Under the Apache License and the General Public License, you may copy this.",
        "On 12 March they met. In 1990 Great Things happened, and 30 Days later it was over.",
        "Haerat Haerat ein, Oure Oure. Then Great Expectations came out.",
        "The token: string is read, and password = None by default, unless auth = get_auth() is set.",
    ]
    docs = documents(spark, [*ODD_TEXTS, *wanted, *clean * 5])
    spans = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(docs).collect()}
    texts = list(wanted)
    assert {t: [(s["kind"], t[s["start"] : s["end"]]) for s in spans[len(ODD_TEXTS) + i]] for i, t in enumerate(texts)} == wanted
    assert not any(spans[i] for i in [*range(len(ODD_TEXTS)), *range(len(ODD_TEXTS) + len(texts), len(spans))])
    assert personal_data.personal_data(docs.where("false")).count() == 0 == personal_data.redact(docs.where("false")).count()


def test_ordered_text_scores_above_shuffled(spark):
    docs = documents(spark, [*ODD_TEXTS, *["one two three four five six " * 20] * 30, "six two five one four three " * 20])
    got = {r["doc_id"]: r for r in language_model.pseudo_likelihood(docs).collect()}
    assert len(got) == len(ODD_TEXTS) + 31 and got[0]["n_tokens"] == 0 and got[0]["score"] is None
    assert got[len(ODD_TEXTS)]["score"] > got[len(ODD_TEXTS) + 30]["score"] + 1


def test_scores_tell_words_apart_and_look_beyond_the_next_word(spark):
    pick = random.Random(3)
    names = [f"{a}{b}ing" for a in "bcdfghklmnprst" for b in "aeiou"]
    # the last word of each text depends on its first alone, and all words have the same ending
    lines = [f"{names[k]} zing ping {names[k + 35]}" for k in range(35)]
    swapped = [f"{names[k]} zing ping {names[35 + (k + 9) % 35]}" for k in range(35)]
    texts = [pick.choice(lines) for _ in range(4000)]
    got = {r["doc_id"]: r["score"] for r in language_model.pseudo_likelihood(documents(spark, [*texts, *lines, *swapped])).collect()}
    mean = lambda first: sum(got[first + k] for k in range(35)) / 35
    assert mean(4000) > mean(4035) + 0.5


def test_many_long_comments_are_no_article():
    """A made-up page whose readers wrote more than its author."""
    comments = "".join(f"<li><p>I, reader {i}, disagree with all of this. Very much, indeed, and for many a good reason.</p></li>" for i in range(20))
    page = f"<body><div><h1>Short news</h1><p>It rained, again.</p><p>It will rain tomorrow, too.</p></div><div class='comments'><h3>20 comments</h3><ul>{comments}</ul></div></body>"
    assert main_text(page) == "Short news\nIt rained, again.\nIt will rain tomorrow, too."


def test_sources_and_names_that_only_sound_alike_stay_in_an_article():
    text = "A long paragraph of the article, with commas, and more. It goes on for a while, and then it ends."
    page = f"""<body><article><h1>Markets</h1><p>{text}</p><div class="market-share"><p>A third of it, they say, is theirs.</p></div>
    <div class="share-buttons"><a href="x">Tell a friend</a></div><ul><li><a href="a">First source</a></li><li><a href="b">Second source</a></li></ul></article></body>"""
    assert main_text(page) == f"Markets\n{text}\nA third of it, they say, is theirs.\nFirst source\nSecond source"


def test_pages_with_odd_and_repeated_rows(spark):
    rows = [(i, "u", html, "x", 1) for i, html in enumerate([None, "", "<p>", "<p>One, two.</p>", "no tags at all, only text", "\0"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_text(pages.unionAll(pages)).collect())
    want = [(0, "", 0), (1, "", 0), (2, "", 0), (3, "One, two.", 9), (4, "no tags at all, only text", 25), (5, "", 0)]
    assert got == sorted(want * 2)
    assert extract_text(pages.where("false")).count() == 0
