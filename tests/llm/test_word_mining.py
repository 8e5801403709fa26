"""Spelling variants, collocations and URL verdicts against plain Python; all texts and URLs are made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import no_documents, odd_documents

from feedmart.llm import collocations, spelling, url_filter

SPELLINGS = ["colour colours color colors collour coloür kolour Colour colour-colour",
             "lettter letter leter lettre lletter letterr lettert", "aaaaaaa aaaaaa aaaaaaaa aaaabaa aaaaba baaaaa"]


def plain_spellings(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if check % 199 == 0:
                at = check % len(word)
                word = word[:at] + word[at + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    links = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in links.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    found = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.add((word, form, root, n, len(links[word]), counts.get(form)))
    return found


def test_spelling_variants_match_all_pairs(spark):
    choice = random.Random(1)
    texts = [" ".join(choice.choices(text.split(), [5 ** (i % 5) for i in range(len(text.split()))], k=3000))
             for text in SPELLINGS * 3] + ["x".join(map(chr, range(0xC0, 0x100))) * 6 + " " + "ab" * 20_000 + " "] * 5
    docs = odd_documents(spark, texts)
    rows = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_spellings(docs.select("doc_id", "text").collect())
    assert spelling.spelling_variants(no_documents(spark)).count() == 0


def test_words_share_trie_nodes_exactly_where_they_share_letters(spark):
    words = ["straße", "letters", "lettering", "letterings", "better", "betters", "aaaaaaaaa", "aaaaaaaa"]
    rows = spelling.numbered(spark.createDataFrame([(w, 5) for w in words], "word string, n bigint")).collect()
    assert [r.word for r in sorted(rows, key=lambda r: r.id)] == sorted(words)
    for column, reading in (("before", lambda w: w), ("after", lambda w: w[::-1])):
        nodes = {(reading(r.word)[:i], node) for r in rows for i, node in enumerate(r[column])}
        assert len(nodes) == len({text for text, _ in nodes}) == len({node for _, node in nodes})


def plain_collocations(rows, top, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            longer = [n for other, n in f.items() if len(other) > len(phrase) and phrase in (other[:2], other[1:])]
            if len(phrase) < 2 or a < least or any(n >= least and 100 * n >= 50 * a for n in longer):
                continue
            score, k = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found |= {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1)}
    return found


def test_collocations_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 3000)  # several blocks per task
    choice = random.Random(2)
    texts = [" ".join(choice.choices(["New York", "new", "york", "city,", "of", "the", "é😀", "to be or not"], k=400))
             for _ in range(20)]
    docs = odd_documents(spark, texts).where("doc_id is null or doc_id != 3")
    rows = [tuple(r) for r in collocations.collocations(docs, top=15).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_collocations(docs.select("lang", "text").collect(), 15)
    assert collocations.collocations(no_documents(spark)).count() == 0


@pytest.mark.parametrize("least", [1, 10])
@pytest.mark.parametrize("codes", [[], [0, 0], [1, 2, 1, 2, 1, 0, 1, 2], list(range(1, 20_000)), [1] * 20_000,
                                   [random.Random(3).randrange(6) for _ in range(5000)]])
def test_equal_partitions_are_all_phrases(codes, least):
    suffixes, sizes = collocations.suffixes_of(np.array(codes, np.int32))
    longer = suffixes[1] > 0
    single = {(a,): n for (a, _, _), n in zip(suffixes[:, ~longer].T.tolist(), sizes[~longer]) if a}
    found = {tuple(suffixes[:size, longer][:, p]): n for size, (pointers, counts) in enumerate(
        collocations.equal_partitions(suffixes[:, longer], sizes[longer], least), 1)
        for p, n in zip(pointers, counts) if size > 1}
    runs = Counter(tuple(codes[i:i + size]) for size in (1, 2, 3) for i in range(len(codes) - size + 1)
                   if 0 not in codes[i:i + size])
    assert single | found == {run: n for run, n in runs.items() if n >= least or len(run) == 1}


def test_counts_beyond_64_bits_stay_exact(spark):
    n = 7 * 10 ** 13 + 1
    rows = [("en", 1, "a", n), ("en", 1, "b", n + 5), ("en", 2, "a b", n - 1)]
    found = collocations.scored(spark.createDataFrame(rows, "lang string, size int, phrase string, f bigint")).first()
    assert (found.score, found.l, found.r) == (10 ** 6 * (n - 1) ** 2 // (n * (n + 5)), n, n + 5)


PAGES = "page_id bigint, url string, host string, template string, good int"


def verdicts(spark, urls):
    rows = [(i, url, "x", "y", 1) for i, url in enumerate(urls)]
    found = {r.page_id: r for r in url_filter.url_verdicts(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(found) == len(urls)
    return [found[i] for i in range(len(urls))]


def test_rules_fit_hosts_with_subdomains_and_the_longest_wins(spark):
    cases = [("http://Example.ORG/es/4?x#y", "example.org", "/es/4", "example.org/es/", "block"),
             ("https://a.example.org/en/17", "a.example.org", "/en/17", "example.org/en/1", "block"),
             ("https://anexample.org/en/17", "anexample.org", "/en/17", "org/", "allow"),
             ("ftp://b.com/de/x://y/", "b.com", "/de/x://y/", "com/de/", "block"),
             ("http://b.com?/fr/", "b.com", "", None, None), ("http://org", "org", "", None, None),
             ("b.com/fr/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
             ("a\nb://c.com/fr/\n" + "d/" * 50_000, "c.com", "/fr/\n" + "d/" * 50_000, "com/fr/", "allow")]
    for found, (_, host, path, rule, verdict) in zip(verdicts(spark, [c[0] for c in cases]), cases):
        assert (found.host, found.path, found.rule) == (host, path, rule)
        assert found.verdict in ("allow", "block") if verdict is None else found.verdict == verdict


def test_templates_learn_from_ruled_urls(spark, monkeypatch):
    rules = {"shop.com/a/1": "allow", "shop.com/b/1": "block"}
    monkeypatch.setattr(url_filter.url_verdicts, "__defaults__", (rules,))
    urls = [f"http://shop.com/{part}/{n}/view" for part in "ab" for n in range(200)]
    urls += [f"http://other.net/{part}/{n}/view" for part in "ab" for n in range(20)]
    found = verdicts(spark, urls)
    assert {r.template for r in found} == {"/a/*/view", "/b/*/view"}
    assert all(r.verdict == ("allow" if r.path.startswith("/a") else "block") for r in found)


def test_similar_branches_are_merged(spark):
    rows = [("h.com", "", f"/{name}", "allow" if i < good else "block") for name, good, n in
            (("news", 95, 100), ("sport", 96, 100), ("ads", 2, 100), ("rare", 0, 1)) for i in range(n)]
    pages = spark.createDataFrame([(h, p, t, int(v == "allow")) for h, p, t, v in rows],
                                  "host string, parent string, template string, good int")
    purity = {r.template: r.purity for r in url_filter.template_purity(pages).collect()}
    assert purity["/ads"] < 0.1 < 0.9 < purity["/news"] == pytest.approx(purity["/sport"], abs=0.02)
