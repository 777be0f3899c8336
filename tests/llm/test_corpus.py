"""Quality, near duplicates, surrogates, pages, shards, search and language model on small made-up rows."""

import random
import re
import time

import numpy as np
import pytest

from failcast.llm import backoff, extraction, overlap, pivots, resharding, supervision, surrogates
from failcast.llm.components import connected_components
from failcast.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, component string, size string"


def words(rng, n, kinds=500):
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = words(rng, 120)
    texts = [None, "", " \n", "one two", "ONE  two", "one two three"]
    for _ in range(60):  # copies with up to five changed words, some of them linked only through others
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    shared = words(rng, 40)
    texts += [" ".join(words(rng, 60) + shared + words(rng, 60)) for _ in range(40)]
    texts += [" ".join(base)] * 20

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert overlap.keep_first(table(spark, texts)).count() == len(set(group))


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 90), (100, 95), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(31), 0), 90: 90, 95: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_quality(spark):
    rng = random.Random(4)
    good = [" ".join(["The", *words(rng, 12, 4000), "of", *words(rng, 5, 4000), "and", "is."]) + "\n" for _ in range(600)]
    clean = ["".join(good[i:i + 6]) for i in range(0, 600, 6)]
    marked = [" ".join(w + "###" for w in t.split()) for t in clean[:15]]
    loud = [t.upper().replace(" ", "!! ") for t in clean[15:30]]
    texts = clean + marked + loud + [None, "", "short text"]
    rows = {r.doc_id: r for r in supervision.judge_quality(table(spark, texts)).collect()}
    assert [rows[i].kept for i in range(len(texts))] == [True] * 100 + [False] * 33
    repeated = supervision.text_statistics(table(spark, ["a b c x a b c", "a a a a", "a b", None])).orderBy("doc_id").collect()
    assert [r.n_repeat_words for r in repeated] == [6, 4, 0, 0]
    assert supervision.judge_quality(table(spark, texts).limit(0)).collect() == []


def test_surrogates(spark):
    # Invented personal data.
    found = ["joe.doe7@mail.example.com", "+1 (017) 555-7713", "4111 1111 1111 1111", "10.20.30.40", "Anna Petersen",
             "0f" * 20, "Иван Петров"]
    texts = [f"Write to {x}, please.\nVersion 2.0 of 2024 is {x}" for x in found] + [" ".join(found), None, "", "nothing"]
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, texts), b"key").collect()}
    new = [rows[i].text[len("Write to "):].split(", please")[0] for i in range(len(found))]
    assert len(set(new)) == len(found) and not set(new) & set(found)
    assert rows[len(found)].text == " ".join(new)  # the same surrogates in every document
    assert all(rows[i].text == f"Write to {x}, please.\nVersion 2.0 of 2024 is {x}" for i, x in enumerate(new))
    assert [rows[i].text for i in range(len(found) + 1, len(texts))] == [None, "", "nothing"]
    assert surrogates.check_digit_fits(new[2].replace(" ", "")) and [len(x) for x in new[2].split()] == [4] * 4
    assert surrogates.GENDER[new[4].split()[0]] == ("latin", "female") and surrogates.GENDER[new[6].split()[0]] == ("cyrillic", "male")
    assert new[0].endswith(".com") and new[1].startswith("+1 (") and set(new[5]) <= set("0123456789abcdef")


@pytest.mark.parametrize("number", [  # Invented numbers.
    "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78", "+33612345678",
    "+34 612 34 56 78", "612 34 56 78", "612 345 678", "91 123 45 67", "+34 91 123 45 67",
    "030 12345678", "0170 1234567", "(030) 1234-5678", "0201/123456", "+49 170 1234567", "+49 (0)30 12 34 56 78", "015112345678",
    "+1 (212) 555-0123", "(212) 555-0123", "212-555-0123", "+1 212 555 0123", "020 7946 0958", "+44 20 7946 0958",
])
def test_phone_numbers_of_four_languages(number):
    text = f"Am 01.02.2024 um 10.30, 05/06/2024: {number}, 2024 1.234.567 0.12 0.34 0.56 2024-01-02 12"
    assert [text[a:b] for a, b, _ in surrogates.personal_data(text)] == [number]
    new = surrogates.surrogate("phone", number, b"key")
    assert new != number and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", number)


@pytest.mark.parametrize("text, names", [  # Invented persons.
    ("Katharina Huber kam. Später sprach Huber, Katharina schwieg. Hubers Haus, das Huber baute.", "Katharina Huber"),
    ("John McDonald met Sarah O'Brien. McDonald's car is old; O'Brien laughed.", "John McDonald Sarah O'Brien"),
    ("We asked John Q. Kennedale. Then Kennedale left.", "John Kennedale"),
    ("STEPHEN MILLER SIGNED. Mr. Miller agreed.", "STEPHEN MILLER Miller"),
    ("Ursula von der Heide und Jean-Pierre Müller-Lüdenfeld. Die Heide, Müller.", "Ursula Heide Jean Pierre Müller Lüdenfeld"),
    ("Gabriel García Marqueza escribió. García Marqueza vive.", "Gabriel García Marqueza"),
    ("Frau Dr. Okonkwe und Prof. Chinue Achebo. Achebo sprach.", "Okonkwe Chinue Achebo"),
    ("My name is Kwamo Nkrumeh. Nkrumeh it is.", "Kwamo Nkrumeh"),
])
def test_every_part_of_a_name_is_replaced(spark, text, names):
    other = "Gestern gab Anna das Buch zurück. Peter und Paul. Mr President."
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(table(spark, [text, other]), b"key").collect()}
    assert rows[1] == other
    old, new = re.findall(r"[\w'’]+", text.replace("'s", " s")), re.findall(r"[\w'’]+", rows[0].replace("'s", " s"))
    stems = {x.lower() for x in names.split()}
    assert len(old) == len(new)
    became = {}
    for a, b in zip(old, new):
        stem = a.lower() if a.lower() in stems else a.lower()[:-1] if a.lower()[:-1] in stems else None
        if stem:
            assert stem not in b.lower() and a.isupper() == b.isupper()
            assert became.setdefault(stem, b.lower()) in (b.lower(), b.lower()[:-1])
        else:
            assert a == b or a == "Q"
    assert set(became) == stems and len(set(became.values())) == len(stems)


def test_surrogates_that_clash_are_drawn_again(spark):
    values = [("phone", f"{i:02d} 000 0000"[:11]) for i in range(50)] + [("ip", f"1.1.1.{i}") for i in range(1, 200)]
    rows = surrogates.assign_surrogates(spark.createDataFrame(values, "kind string, value string"), b"key").collect()
    assert len(rows) == len({r.surrogate for r in rows}) == len(values)
    assert not {r.surrogate for r in rows} & {v for _, v in values}


def test_main_text(spark):
    body = "A long sentence, with commas, tells what happened &amp; why it matters to all of us.  "
    html = (f"<html><body><div class='nav'><a href='/'>Home</a></div><header>Site</header><div id=content><h1>Title</h1><p>{body * 2}"
            f"<p>Short.<ul><li>One</ul><form>Mail</form><div class='share-buttons'>Share</div><p>{body}</div>"
            f"<div class='sidebar'><p>{body}</p></div><section id='comments'><p>{body * 4}</p></section>"
            "<script>var p='<p>no</p>'</script><footer>End</footer></body></html>")
    one = " ".join(body.replace("&amp;", "&").split())
    pages = spark.createDataFrame([(1, None, html), (2, "u", None), (3, "u", ""), (4, "u", "<p>")], "page_id long, url string, html string")
    rows = {r.page_id: (r.text, r.n_chars) for r in extraction.extract_text(pages).collect()}
    want = f"Title\n\n{one} {one}\n\nShort.\n\nOne\n\n{one}"
    assert rows == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


PROSE = "A long sentence, with commas, tells what happened and why it matters to all of us."


@pytest.mark.parametrize("mark", ["site has-sidebar", "overflow-hidden", "header-fixed", "sidebar", "comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_class_around_the_page_keeps_its_article(mark, tag):
    html = (f"<body><div class='{mark}'><div class=site-header><p>Site</p></div><{tag}><div class=entry-header><h1>Title</h1></div>"
            f"<p>{PROSE}</p><h2 id=related class=section-header>Part</h2><p>{PROSE}</p><div class=ad-slot>Buy</div></{tag}></div>")
    assert extraction.main_text(html) == f"Title\n\n{PROSE}\n\nPart\n\n{PROSE}"


def test_replies_longer_than_the_article_are_left_out():
    replies = f"<div id=comments><article class=comment-body><p>{PROSE * 5}</p></article></div>"
    for tag in ("article", "div"):
        assert extraction.main_text(f"<main><{tag}><p>{PROSE}</p><p>{PROSE}</p></{tag}>{replies}</main>") == f"{PROSE}\n\n{PROSE}"


@pytest.mark.parametrize("inner, want", [
    (f"<div><h1>Title</h1><div>{PROSE * 9}</div></div>", ["Title", PROSE * 9]),
    (f"<div><div><p>{PROSE * 9}</p></div><div><h2>Part</h2><p>{PROSE}</p></div><p>Short.</p></div>", [PROSE * 9, "Part", PROSE, "Short."]),
    ("".join(f"<div><div><h2>{n}</h2><p>{PROSE * n}</p></div></div>" for n in (1, 9, 2)),
     [x for n in (1, 9, 2) for x in (str(n), PROSE * n)]),
])
def test_unmarked_articles_stay_whole(inner, want):
    links = "<div><p><a href=/a>Home</a></p><p><a href=/b>About us</a></p></div>"
    html = f"<body><div>Logo</div>{links}<div><div>{inner}</div></div>{links}<div>Imprint</div></body>"
    assert extraction.main_text(html) == "\n\n".join(want)


@pytest.mark.parametrize("mark", ["user-comments", "reader-comments", "comment-respond", "fb-comments", "commentlist", "comments__list",
                                  "userComments", "responses", "discussion"])
def test_reader_comments_are_left_out(mark):
    replies = f"<div class='{mark}'><p>{PROSE}</p><p>{PROSE}</p></div>"
    assert extraction.main_text(f"<main><article><p>{PROSE * 2}</p></article>{replies}</main>") == PROSE * 2


def test_title_and_lead_beside_the_article_stay():
    html = (f"<main><h1>Title</h1><div><p>A lead.</p></div><article><p>{PROSE}</p><p>{PROSE}</p></article>"
            "<ul><li><a href=/a>Another story</a></li></ul><article><p>Teaser.</p></article></main>")
    assert extraction.main_text(html) == f"Title\n\nA lead.\n\n{PROSE}\n\n{PROSE}"


@pytest.mark.parametrize("piece", ["<div>text, more ", "<div class=menu>text ", "<section><li>text </b></i></table>", "</section><div>"])
def test_deep_pages_take_no_longer(piece):
    start = time.process_time()
    extraction.main_text("<body>" + piece * 20_000)
    assert time.process_time() - start < 5


def test_figures_keep_their_tables_and_captions():
    html = (f"<article><p>{PROSE}</p><figure class=wp-block-table><table><tr><td>Height<td>12 m</table><figcaption>Sizes</figcaption>"
            f"</figure><p>{PROSE}</p></article>")
    assert extraction.main_text(html) == "\n\n".join([PROSE, "Height", "12 m", "Sizes", PROSE])


def test_shards(spark, tmp_path):
    sizes = random.Random(5)
    texts = [None, ""] + ["é" * sizes.randrange(200) for _ in range(3000)]
    path, out = str(tmp_path / "old"), str(tmp_path / "new")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(3).write.parquet(path)
    rows = resharding.reshard(spark, path, out, 4).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == list(enumerate(texts))
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(4)}
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    totals = [sum(len((r.text or "").encode()) + 1 for r in x) for x in by_shard.values()]
    assert max(totals) - min(totals) <= 1000


@pytest.mark.parametrize("seed", range(5))
def test_transfers_move_the_fewest_bytes(seed):
    rng = random.Random(seed)
    old = [rng.randrange(50) for _ in range(rng.randrange(1, 7))]
    new = resharding.equal_capacities(sum(old), 4)
    flow = resharding.cheapest_transfers(old, new)
    assert [sum(n for o, _, n in flow if o == i) for i in range(len(old))] == old
    assert [sum(n for _, t, n in flow if t == i) for i in range(4)] == new
    # No plan keeps more in place than the smaller of a shard's old and new size.
    assert sum(n for o, t, n in flow if o == t) == sum(map(min, old, new))


def test_top_products(spark):
    rng = np.random.default_rng(6)
    vectors = np.vstack([rng.integers(-50, 50, (300, 8)), np.ones((20, 8), int), np.zeros((2, 8), int)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None)]
    got = pivots.top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 40 = 0", 5).collect()
    want = set()
    for q in range(0, len(vectors), 40):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert set(map(tuple, got)) == want
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert pivots.top_products(none, "true").collect() == []


def test_backoff_scores_equal_the_definition(spark):
    from math import log10

    rng = random.Random(8)
    texts = [None, "", *[" ".join(words(rng, rng.randrange(1, 30), 12)) for _ in range(40)], *["only these have it"] * 6]
    path = str(tokenizer_file("byte_bpe_50k.json"))
    got = {r.doc_id: r for r in backoff.score_texts(table(spark, texts), path, partitions=7).collect()}
    from tokenizers import Tokenizer

    ids = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for i, own in enumerate(ids):
        counts, total = {}, 0
        for j, other in enumerate(ids):
            if j != i:
                total += len(other)
                for n in (1, 2, 3):
                    for at in range(len(other) - n + 1):
                        counts[tuple(other[at:at + n])] = counts.get(tuple(other[at:at + n]), 0) + 1

        def score(gram):
            if len(gram) == 1:
                return max(counts.get(gram, 0), 1) / total
            return counts[gram] / counts[gram[:-1]] if gram in counts else backoff.BACKOFF * score(gram[1:])

        # At the start of a text the missing context costs a step back.
        want = sum(log10(score(tuple(own[max(0, at - 2):at + 1])) * backoff.BACKOFF ** max(0, 2 - at)) for at in range(len(own)))
        assert got[i].n_tokens == len(own) and got[i].log_score == pytest.approx(want, abs=1e-9)
        assert (got[i].perplexity is None) == (not own)
    assert len({round(got[i].log_score, 9) for i in range(len(texts) - 6, len(texts))}) == 1  # whatever their doc_id
    assert backoff.score_texts(table(spark, ["a"]).limit(0), path).collect() == []
