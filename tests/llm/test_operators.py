"""The corpus operators on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import string
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from rentstar.llm import (
    decontaminate, html_text, jaccard_join, language, mixture, shards, suffix_tree, token_counts, top_k, warc,
)

DOCS = "doc_id long, text string, lang string, source string, shard string"


def prose(seed: int, n: int, words: str = "river stone green walks under bright moon slow quiet tree house wind over cold water") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) + draw.choice(["", "", "s", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 60), "en", f"src{i % 3}", "x") for i in range(40)]
    rows += [(100, None, None, None, None), (101, "", "en", None, None), (102, "!!! 123", "en", "src0", None), (None, prose(7, 60), None, "src1", None)]
    rows += [(200, rows[3][1], "en", "src0", None), (201, rows[3][1] + " end", "en", "src0", None), (5, rows[5][1], "en", "src2", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_every_shard_fits_unless_one_row_does_not(docs, nothing, spark):
    limit = 1500
    repeated = docs.unionByName(spark.createDataFrame([(300, "same text", "en", "a", None)] * 400, DOCS))
    rows = shards.assign_shards(repeated, limit).collect()
    assert len(rows) == repeated.count()
    held: dict = {}
    for r in rows:
        held.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in held.values())
    plain = [s for s in held if "+" not in s]
    assert not any(a != b and b.startswith(a) for a in plain for b in plain)
    assert shards.assign_shards(nothing).count() == 0


def test_benchmark_items_are_found_whole_and_slightly_changed(spark, docs, nothing):
    items = [(i, prose(1000 + i, 40)) for i in range(20)] + [(77, None), (None, "a b c d e f"), (78, "river stone")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[4][1].split()
    changed[0] = "other"
    leaky = [(1, f"{prose(1, 30)} {items[3][1].upper()}! {prose(2, 30)}"), (2, " ".join(changed)), (3, prose(3, 200)), (4, None)]
    found = decontaminate.find_leaks(spark.createDataFrame(leaky, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 3), (2, 4)}
    assert decontaminate.drop_leaks(docs, benchmark).count() == docs.count()
    assert decontaminate.find_leaks(nothing, benchmark).count() == 0


def test_multi_index_finds_every_fingerprint_within_the_radius():
    draw = random.Random(1)
    for _ in range(2000):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), decontaminate.RADIUS):
            b ^= 1 << bit
        blocks = zip(a.to_bytes(8, "little"), b.to_bytes(8, "little"), strict=True)
        assert any(near[x, y] for near, (x, y) in zip(decontaminate._NEAR, blocks, strict=True))


def brute_force_leaks(text: str, items: dict[int, str]) -> dict[int, float]:
    """The highest weighted Jaccard similarity of any window with each item, if high enough."""

    def shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    words, found = text.lower().split(), {}
    for number, item in items.items():
        own = item.lower().split()
        for at in range(max(1, len(words) - len(own) + 1)):
            window, wanted = shingles(words[at : at + len(own)]), shingles(own)
            similarity = (window & wanted).total() / max(1, (window | wanted).total())
            if similarity >= 0.8:
                found[number] = max(similarity, found.get(number, 0.0))
    return found


def test_every_similar_window_is_found():
    draw = random.Random(3)
    items = {i: prose(500 + i, draw.choice([5, 6, 12, 30, 31, 80])) for i in range(60)}
    index = decontaminate.ItemIndex.build(list(items.items()))
    for _ in range(12):
        parts = []
        for number in draw.sample(range(60), 6):
            words = items[number].split()
            for _ in range(draw.choice([0, 0, 1, 2])):
                words[draw.choice([0, 1, -1, -2, len(words) // 2])] = "other"
            parts += [*words, *prose(draw.random(), draw.choice([0, 3, 20])).split()]
        text = " ".join(parts)
        found = index.matches(text)
        assert {number: similarity for number, similarity, _ in found} == pytest.approx(brute_force_leaks(text, items))
        for number, similarity, first in found:
            size = len(items[number].split())
            window = " ".join(parts[first : first + size])
            assert brute_force_leaks(window, {number: items[number]}) == {number: pytest.approx(similarity)}


def test_a_text_of_thousands_of_items_is_searched_in_little_memory():
    items = [(i, " ".join(f"w{i}x{k}" for k in range(30))) for i in range(4000)]
    index = decontaminate.ItemIndex.build(items)
    tracemalloc.start()
    found = index.matches(" ".join(text for _, text in items))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(i, 1.0, 30 * i) for i in range(4000)]
    assert peak < 300e6


def test_short_items_are_found_as_whole_lines_and_unspaced_scripts_by_letter():
    items = [(1, "Paris, France"), (2, "今日はとても良い天気ですね"), (3, "?!"), (4, "paris france")]
    index = decontaminate.ItemIndex.build(items)
    assert index.matches("Where?\n paris: FRANCE. \nnext") == [(1, 1.0, 1), (4, 1.0, 1)]
    assert index.matches("I like Paris, France") == []
    assert index.matches("朝。今日はとても良い天気ですね。散歩に行きます") == [(2, 1.0, 1)]
    assert index.matches("?!\n\n") == index.matches("") == index.matches(None) == []


def test_languages_are_told_apart_on_held_out_texts(spark, small_dir, nothing):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.fit(table.where("doc_id % 4 <> 2"))
    held = table.where("doc_id % 4 = 2 AND lang IS NOT NULL AND text IS NOT NULL")
    right = held.select((language.predict(model, "text")["lang_pred"] == F.col("lang")).cast("int").alias("r")).agg(F.avg("r")).first()[0]
    assert right > 0.98
    assert [model.predict(t, language.WordMemory(model)) for t in (None, "", "12 !", "²")] == [("und", 0.0, False)] * 4
    assert language.fit(nothing).predict("text", language.WordMemory(language.fit(nothing))) == ("und", 0.0, False)


def test_every_language_is_learnt_and_unknown_scripts_are_told(spark):
    # Made-up languages, each with words of its own.
    rows = [(i, f"{'abcdefghij'[i // 60]}o{'klmnpqrstu'[i // 6 % 10]}i{'vwxyzbcdfg'[i % 10]} " * 5, f"l{i}") for i in range(600)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    memory = language.WordMemory(model)
    assert len(model.languages) == 600
    distinct = Counter(text for _, text, _ in rows)
    for _, text, lang in rows:
        found, score, known = model.predict(text, memory)
        assert known and (found == lang or distinct[text] > 1) and score > 0.5 / distinct[text]
    assert model.predict("Добрый день", memory)[2] is False
    memory.most = 2
    assert model.predict(" ".join(text for _, text, _ in rows[:9]) + rows[20][1] * 9, memory)[0] == "l20"


def test_word_scores_follow_their_definition():
    words = pd.DataFrame([("x", "ab", 3), ("y", "ab", 1), ("y", "cd", 5)], columns=["lang", "term", "n"])
    grams = pd.DataFrame([("x", "a", 4), ("y", "b", 2), ("x", "ab", 7)], columns=["lang", "term", "n"])
    model = language.LanguageModel.build(["x", "y"], words, grams)
    expected = [
        [math.log(4 / 5), math.log(2 / 8)],  # a word of the model
        [math.log(8 / 8), math.log(1 / 1)],  # no word, but the n-gram "ab"
        [(math.log(5 / 6) + math.log(1 / 6)) / 2, (math.log(1 / 4) + math.log(3 / 4)) / 2],  # "b" and "a" only
        [0, 0],
    ]
    assert model.word_scores(["ab", "xab", "ba", "z"]) == pytest.approx(np.array(expected))


def test_token_counts_are_those_of_the_library_at_every_prefix():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECE_MODEL)
    counter, library = token_counts.TokenCounter(path), sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(2)
    texts = ["", " ", "\n a", "▁a▁", "<s> x</s>", "日本 語"] + ["".join(draw.choice("abA. \n\t2²ö,▁<s>é日") for _ in range(30)) for _ in range(200)]
    for text in texts:
        counts = [len(library.encode(text[:k])) for k in range(len(text) + 1)]
        assert counter.count(text) == counts[-1]
        assert counter.prefix_counts(text) == counts
        assert counter.fit(text, 5) == (counts[-1], max(k for k, n in enumerate(counts) if n <= 5))
    assert counter.fit(None, 5) == (0, 0)


def test_a_budget_ends_inside_a_long_run_without_spaces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECE_MODEL)
    counter, library = token_counts.TokenCounter(path), sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(5)
    for letters in (string.ascii_letters + string.digits, "aehnorstz", "a", "日本語中文字的"):
        text = "".join(draw.choices(letters, k=100_000))
        encoded = []
        counter.model = _Counting(library, encoded)
        n, kept = counter.fit(text, 4096)
        assert n == len(library.encode(text))
        assert len(library.encode(text[:kept])) <= 4096 < min(len(library.encode(text[:k])) for k in range(kept + 1, kept + 40))
        assert sum(encoded) < 20 * len(text)


def test_tokens_follow_from_the_order_of_merges_alone():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECE_MODEL)
    counter, library = token_counts.TokenCounter(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [prose(i, 50) for i in range(20)] + [c * k + "x" for c in " =-a" for k in range(1, 70)]
    encoded = []
    counter.model = _Counting(library, encoded)
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]
    assert not encoded


class _Counting:
    """An encoder that notes how many characters it is given."""

    def __init__(self, model, encoded: list[int]):
        self.model, self.encoded = model, encoded

    def encode(self, texts, **options):
        self.encoded.append(len(texts) if isinstance(texts, str) else sum(map(len, texts)))
        return self.model.encode(texts, **options)


def test_suffix_tree_beats_word_frequencies_on_held_out_texts(spark, small_dir, docs, nothing):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = suffix_tree.score_texts(table, F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[1] < rows[0] < 0
    scored = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.lit(True)).collect()}
    assert scored[100].n_tokens == scored[101].n_tokens == 1
    assert scored[5].n_tokens == 61 == scored[5].n_known
    assert suffix_tree.score_texts(nothing, F.lit(True)).count() == 0


def test_every_context_that_differs_enough_is_used(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "PLACES", 101)  # most grams are joined
    draw = random.Random(6)
    signs = [chr(0x4E00 + i) for i in range(1500)]  # more than have numbers of their own
    texts = [prose(i, 80) for i in range(30)] + ["".join(signs[(k + j) % 1500] for j in range(300)) for k in range(0, 1500, 50)]
    held = [prose(99, 50), "".join(signs[700:900]), "".join(draw.sample(signs, 200)), "new ß"]
    rows = [(i, t) for i, t in enumerate(texts + held)]
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < len(texts)).collect()}

    shown = Counter(c for t in texts for c in t if c > "\x7f")
    numbers = suffix_tree.letter_numbers(sorted(shown, key=lambda c: (-shown[c], c)))
    after: dict = defaultdict(Counter)
    depth = suffix_tree.DEPTH
    for text in texts:
        letters = suffix_tree.spell(text, numbers).tolist()
        for i in range(depth, len(letters)):
            for k in range(depth + 1):
                after[tuple(letters[i - k : i])][letters[i]] += 1

    def kept(context: tuple) -> bool:
        own, outer = after[context], after[context[1:]]
        return sum(n * math.log(n / own.total() / (outer[a] / outer.total())) for a, n in own.items()) > suffix_tree.LEAST_GAIN

    keep = {c for c in list(after) if not c or kept(c)}

    def probability(context: tuple, letter: int) -> float:
        outer = probability(context[1:], letter) if context else 1 / suffix_tree.LETTERS
        own = after[context] if context in keep else None
        return (len(own) * outer + own[letter]) / (len(own) + own.total()) if own else outer

    for i, text in rows:
        letters = suffix_tree.spell(text, numbers).tolist()
        want = sum(math.log10(probability(tuple(letters[k - depth : k]), letters[k])) for k in range(depth, len(letters)))
        assert got[i] == pytest.approx(want)
    assert got[len(texts) + 1] > got[len(texts) + 2] / 2  # signs in a learnt order


def test_mix_reaches_its_targets(docs, nothing):
    rows = mixture.mixed(docs).collect()
    assert len(rows) == docs.count()
    sizes = {r.source: r.source_size for r in rows}
    total = sum(sizes.values())
    level = {"src0": 5, "src1": 2, "src2": 1, None: 5}
    goal, full = dict.fromkeys(sizes, 0.0), set()
    while True:  # share again what the full sources can't take
        left = 1.5 * total - sum(2 * sizes[s] for s in full)
        weight = sum(level[s] for s in sizes if s not in full)
        goal = {s: 2.0 * sizes[s] if s in full else left * level[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and goal[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for source, target in goal.items():
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.copies * r.size for r in own) - target) <= 60
    assert mixture.mix(docs).count() == sum(r.copies for r in rows)
    assert mixture.mix(nothing).count() == 0
    names = ("whole", "cut", "size", "_source", "_copy", "a.b")
    named = docs.select("*", *[F.lit("own").alias(n) for n in names])
    assert set(mixture.mixed(named).columns) == {*named.columns, "source_size", "target", "copies"}
    taken = mixture.mix(named)
    assert taken.count() == mixture.mix(docs).count() and {r[len(docs.columns):] for r in taken.collect()} == {("own",) * len(names)}


def test_top_k_matches_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-1.5, 0.25, 0.5, 2.0]) for _ in range(4)]) for i in range(120)]
    odd = [(500, None), (501, [1.0, None, 1.0, 1.0]), (502, [float("nan")] * 4), (503, [float("inf")] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd, "id long, v array<float>").select("id", top_k.scaled("v").alias("vector"))
    got = {tuple(r) for r in top_k.top_k(table, table.where("id % 20 = 0"), 7).collect()}
    want = set()
    for q, v in rows[::20]:
        scores = sorted((-sum(int(64 * a // 1) * int(64 * b // 1) for a, b in zip(v, w, strict=True)), i) for i, w in rows if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert got == want


def test_similar_documents_match_exact_similarities(spark, docs, nothing):
    draw, texts = random.Random(4), []
    for i in range(12):
        words = prose(i, 150).split()
        texts.append(" ".join(words))
        for _ in range(5):
            words = list(words)
            words[draw.randrange(150)] = "changed"
            texts.append(" ".join(words))
    sets = [set(jaccard_join.shingle_set(t).tolist()) for t in texts]
    links = [[j for j in range(len(texts)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(texts))]
    found = {r.doc_id: r for r in jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].n_links for i in range(len(texts))] == [len(x) for x in links]
    assert all(found[i].class_id == found[j].class_id for i, x in enumerate(links) for j in x)
    assert len({r.class_id for r in found.values()}) == 12
    odd = jaccard_join.similar_documents(docs).collect()
    assert len(odd) == docs.count()
    groups = {r.doc_id: (r.class_id, r.n_links) for r in odd}
    assert groups[3] == groups[200] == groups[201] == (3, 2)
    assert groups[100] == (100, 0) and groups[102] == (102, 0) and groups[5] == (5, 1) and groups[None] == (7, 1)
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_archives_return_every_page(spark, tmp_path):
    rows = [(i, f"http://www.site{i % 3}.example.com/{i // 4}?q={i}#x", f"<p>page é {i // 2}\r\n\r\nWARC/1.1</p>") for i in range(60)]
    rows += [(70, None, None), (71, "not a url [", ""), (72, rows[0][1], "x" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/a")
    warc.build_index(spark, f"{tmp_path}/a", f"{tmp_path}/i")
    got = warc.read_captures(f"{tmp_path}/a", warc.find_captures(spark, f"{tmp_path}/i", pages.select("url"))).collect()
    last = {html or "": i for i, _, html in rows}
    want = {
        (i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), last[h or ""] if last[h or ""] != i else None)
        for i, _, h in rows
    }
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == want and len(got) == len(rows)
    assert {r.page_id: bytes(r.payload).decode() for r in got if r.record_type == "response"} == {i: h for h, i in last.items()}
    one = warc.find_captures(spark, f"{tmp_path}/i", pages.where("page_id = 0").select("url"))
    assert {r.page_id for r in warc.read_captures(f"{tmp_path}/a", one).collect()} == {0, 72}


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<body><header><a href=x>Home</a></header><div id=w><div class='sidebar'><p>Buy, now, a, b, c, d, e, f.</p></div>"
        "<div class='content'><h2>Title</h2><p>First  &amp; best\nparagraph, with commas, and some length.<p>Second&nbsp;one, too.</div>"
        "<div class='comments'><p>Great, post, I, liked, it, very, much.</p></div></div><form><p>Sign up</p></form><script>'<p>no</p>'</script>"
    )
    assert html_text.main_text(page) == "Title\nFirst & best paragraph, with commas, and some length.\nSecond one, too."
    assert [html_text.main_text(t) for t in (None, "", "<nav>menu</nav>", "plain &lt;text")] == ["", "", "", "plain <text"]


def test_main_text_is_found_in_wrappers_named_like_surroundings():
    article = "<h1>Title</h1>" + "<p>A paragraph, with commas, and enough length to be read as an article.</p>" * 4
    text = html_text.main_text(f"<div>{article}</div>")
    assert text.count("\n") == 4
    around = "<header><a href=x>Home</a></header><div class='sidebar'><p>Buy, now.</p></div>{}<div class=footer><p>Imprint</p></div>"
    for wrapper in ("<form>{}</form>", "<div class='no-sidebar'>{}</div>", "<form><div id=content-sidebar>{}</div></form>"):
        assert html_text.main_text(wrapper.format(around.format(f"<div>{article}</div>"))) == text
        assert html_text.main_text(around.format(wrapper.format(f"<article>{article}</article>"))) == text
    titled = article.replace("<h1>Title</h1>", "<header class='entry-header'><h1>Title</h1></header>")
    assert html_text.main_text(f"<article>{titled}</article>") == text
    comments = "<div class=comments>" + "<p>Great, post, I, liked, it.</p>" * 4 + "</div>"
    assert html_text.main_text(f"<div>{article}</div>{comments}") == text


def test_main_text_keeps_short_articles_and_sections():
    # Comments made up for the test.
    comments = "<div id=comments>" + "<p>Great, post, I, liked, it, and, more, of, them, please.</p>" * 20 + "</div>"
    short = "<h1>Title</h1><p>One short paragraph.</p>"
    for page in (f"<article>{short}</article>{comments}", f"<div>{short}</div>{comments}", f"<form><article>{short}</article>{comments}</form>"):
        assert html_text.main_text(page) == "Title\nOne short paragraph."
    long = "<p>A paragraph, with commas, and enough length to be read as an article.</p>" * 9
    text = html_text.main_text(f"<div><section>{long}</section><section><h2>Last</h2><p>Short end.</p></section></div>")
    assert text.endswith("article.\nLast\nShort end.") and text.count("\n") == 10


def test_time_of_main_text_grows_with_the_page():
    start = time.perf_counter()
    text = html_text.main_text("<b><p>Never, closed.</p>" * 20_000)
    assert text.count("\n") == 19_999 and time.perf_counter() - start < 5
