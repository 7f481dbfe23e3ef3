"""Operators against plain versions of themselves, on made-up texts and against the tokenizer library."""

import glob
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mercata.llm import decontamination, fingerprints, jobs, language_id, line_dedup, markup, near_dedup, repeated_strings, sharding, url_filters
from mercata.llm.common import read, ship
from mercata.llm.jobs import URL_RULES
from mercata.llm.sentencepiece import Pieces
from mercata.llm.shingles import Permutations
from mercata.llm.suffixes import common_prefixes, suffix_array
from mercata.llm.token_counts import SCHEMA, Totals, removed, revised


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: copies, edited copies, shared passages and periodic ones."""
    ship(spark)
    pick = random.Random(4)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(2, 7))) for _ in range(300)]
    base = [[pick.choice(words) for _ in range(pick.randint(3, 90))] for _ in range(40)]
    made = [" ".join(b) for b in base]
    for _ in range(80):
        copy = list(pick.choice(base))
        for _ in range(pick.randint(0, 4)):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        made.append(" ".join(copy))
    made += [f"{made[1]} {made[2]}", "ab " * 90, "x" * 250, "", None]
    return dict(enumerate(made))


def _frame(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")


def test_near_duplicates(spark, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_dedup.near_duplicates(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_similar_documents_meet_behind_unlike_ones(spark):
    ship(spark)
    shared = " ".join(f"w{i}" for i in range(100))
    docs = {i: shared + "".join(f" x{i}y{k}" for k in range(45 if i < 60 else 10)) for i in range(62)}
    assert [tuple(r) for r in fingerprints.similar_documents(_frame(spark, docs)).collect()] == [(60, 61)]


@pytest.mark.parametrize("high", [0, 1])
def test_only_texts_with_a_match_go_on_to_the_full_comparison(high):
    # made-up texts of equal length that begin alike; only 6, 7 and 8 go on alike
    texts = [" ".join(f"w{k}" if k < (20 if i < 6 else 390) else f"x{i}y{k}" for k in range(400)) for i in range(9)]
    n_shingles, _, _, n_samples, _, bitmap = near_dedup.marks(texts, Permutations(near_dedup.BANDS * near_dedup.ROWS))
    component = [*range(7), 7, 7]
    table = pa.table({
        "id": pa.array(range(9), pa.int64()), "band": [0] * 9, "component": component, "n_shingles": n_shingles, "n_samples": n_samples,
        "bitmap": bitmap, "bands": [[1] * near_dedup.BANDS] * 9, "own": [i % 2 * high for i in range(9)], "low": [0] * 9, "high": [high] * 9})
    # 7 and 8 are in one component already; where blocks 0 and 1 meet, 6 and 8 are in the same one
    assert near_dedup._with_a_match(table, 75).column("id").to_pylist() == ([6, 7] if high else [6, 7, 8])
    assert near_dedup._with_a_match(table.slice(0, 6), 75).num_rows == 0


@pytest.mark.parametrize("spread", [20_000, 1])
def test_repeated_strings(spark, texts, monkeypatch, spread):
    monkeypatch.setattr(repeated_strings, "SPREAD", spread)
    seen, kept = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        kept[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeated_strings.without_repeats(_frame(spark, texts)).collect()} == kept


def test_suffix_array_and_common_prefixes():
    pick = random.Random(3)
    for _ in range(300):
        text = "".join(pick.choice("abc") for _ in range(pick.randint(0, 40))).encode() * pick.choice([1, 2, 3]) + b"\0"
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data.astype(np.int64))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(data, order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def test_pieces_are_those_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, pieces = SentencePieceProcessor(model_file=path), Pieces(open(path, "rb").read())
    pick = random.Random(1)
    texts = ["", *[" " * n + "word" for n in range(40)], *["a" * n for n in range(40)]]
    texts += ["".join(pick.choice(list(pieces.packed)) for _ in range(pick.randint(1, 12))) for _ in range(3000)]
    texts += ["".join(pick.choice(" \n\t\x00abcdeilnorst.,A中😀é̂") for _ in range(pick.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        ids = [library.bos_id(), *library.encode(text), library.eos_id()]
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == ids
        assert pieces.decode(pieces.encode(text)) == library.decode(ids)


def test_repeated_runs_of_lines(spark):
    a, b, c = "a" * 120, "b" * 80, "c" * 79
    docs = {1: f"{a}\n{b}\nend", 2: f"start\n{a}\n{b}", 3: f"{a}\n{c}\nx", 4: f"{a}\n{c}\ny", 5: f"{b}\n{a}", 6: f"{c}\n{a}\n{b}\n{a}"}
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_runs(_frame(spark, docs)).collect()}
    assert found == docs | {2: "start", 6: c}


def test_layout_lines_are_no_repeats(spark):
    docs = {1: "title\n\n\n\nbody", 2: "other\n\n\n\ntext", 3: "a {\n}\n}\n}\nfirst", 4: "b {\n}\n}\n}\nsecond", 5: f"{'-' * 300}\nx", 6: f"{'-' * 300}\ny"}
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_runs(_frame(spark, docs)).collect()} == docs


def test_repeated_lines_equal_a_plain_search(spark):
    pick = random.Random(8)
    stock = ["", "}", *(f"line {i} " + "words " * pick.choice((0, 1, 4, 20, 40)) for i in range(12))]  # made up
    docs = {i: "\n".join(pick.choice(stock) for _ in range(pick.randint(1, 14))) for i in range(150)}
    seen, expected = set(), {}
    for i, text in docs.items():
        lines, cut = text.split("\n"), set()
        for at in range(len(lines)):
            for size in (1, 2, 3):
                run = tuple(lines[at:at + size])
                letters = sum(c.isalnum() for line in run for c in line)
                if len(run) == size and letters >= 20 and (size == 3 or sum(map(len, run)) >= 200):
                    cut |= set(range(at, at + size)) if run in seen else set()
                    seen.add(run)
        expected[i] = "\n".join(line for at, line in enumerate(lines) if at not in cut)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_runs(_frame(spark, docs)).collect()} == expected
    assert expected != docs


def test_edited_benchmark_item_is_found(spark):
    ship(spark)
    item = "the quick brown fox jumps over the lazy dog while nobody is looking at it"
    docs = {1: f"before {item} after", 2: f"before {item.replace('quick', 'quack')} after", 3: item[:40], 4: "nothing of the kind"}
    items = spark.createDataFrame([(7, item), (8, None), (9, "dog")], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in decontamination.leaks(_frame(spark, docs), items).collect()) == [
        (1, 7, 0), (1, 9, 0), (2, 7, 1), (2, 9, 0)]


def test_benchmark_item_in_other_case_is_found(spark):
    ship(spark)
    item = "Die Straße zum Großen Markt führt über die İnsel, sagt ΟΔΥΣΣΕΥΣ am frühen Morgen"  # made up
    capitals = "".join(c.upper() if len(c.upper()) == 1 else c for c in item)
    docs = {1: f"ß İ {capitals} after", 2: f"before {item.lower()}", 3: capitals[:40]}
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r.doc_id: (r.end, r.edits) for r in decontamination.leaks(_frame(spark, docs), items).collect()}
    assert found == {1: (4 + len(item), 0), 2: (7 + len(item.lower()), 2)}  # a small İ is two characters


def test_shards_are_even_and_keep_copies_together(spark):
    docs = _frame(spark, {i: f"text {i // 3}" if i < 300 else "hot" for i in range(500)})  # a third of the rows are one text
    rows = sharding.balanced_shards(docs, 7).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert sorted(map(len, slots)) == [71] * 4 + [72] * 3 and all(s == list(range(len(s))) for s in slots)


@pytest.mark.parametrize("size", [600, 12_000])
def test_few_groups_of_copies_are_split(spark, size):
    texts = {i: "hot" if i % 3 == 0 else f"text {i // 6}" if i % 2 else f"alone {i}" for i in range(size)}
    texts |= {i: f"pair {i % (size // 12)}" for i in range(size) if texts[i].startswith("alone") and i % 4 == 0}
    where = {}
    for r in sharding.balanced_shards(_frame(spark, texts), 6).collect():
        where.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(where.pop("hot")) <= 3 and sum(len(shards) > 1 for shards in where.values()) <= 6


def test_pairs_meet_where_no_shard_has_room(spark):
    texts = {i: f"pair {i % 3000}" for i in range(6000)}  # every row is linked, so shards are full from the start
    where = {}
    for r in sharding.balanced_shards(_frame(spark, texts), 6).collect():
        where.setdefault(texts[r.doc_id], []).append(r.shard)
    assert sum(len(set(shards)) > 1 for shards in where.values()) <= 150


def test_shards_admit_what_leaves_room():
    assert sharding._admitted({(0, 1): 10, (1, 0): 10}, [0, 0]) == [1.0, 1.0]
    assert sharding._admitted({(0, 1): 10}, [0, 4]) == [1.0, 0.4]
    assert sharding._admitted({(0, 1): 10, (1, 2): 10}, [0, 0, 5]) == [1.0, 0.5, 0.5]


def test_url_verdicts_equal_those_of_trying_every_rule(spark):
    ship(spark)
    pick = random.Random(6)
    parts = ["com", "net", "example", "shop", "www", "a-b", "Shop"]
    rules = [url_filters.Rule(pick.choice(["allow", "block"]), pattern) for pattern in sorted({
        ".".join(pick.choices(parts[:5], k=pick.randint(1, 3))) + "/" + pick.choice(["", "en/", "en", "*/x"]) for _ in range(60)})]
    urls = {i: f"http://{'.'.join(pick.choices(parts, k=pick.randint(1, 4)))}/{pick.choice(['', 'en/', 'en/x', 'eng', 'a/x', 'EN/'])}"
            for i in range(800)}
    expected = {}
    for i, url in urls.items():
        host, _, path = url[7:].partition("/")
        fitting = []
        for rule in rules:
            of_host, _, of_path = rule.pattern.partition("/")
            start, star, rest = of_path.partition("*")
            if f".{host.lower()}".endswith(f".{of_host}") and path.startswith(start) and (not star or rest in path[len(start):]):
                fitting.append(rule)
        best = max(fitting, key=lambda r: len(r.pattern), default=None)
        expected[i] = (len(best.pattern), True) if best else (0, False)
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    verdict = {r.pattern: r.verdict for r in rules}
    for r in url_filters.judge(pages, rules, ()).collect():
        assert (len(r.rule or ""), r.rule is not None) == expected[r.page_id], urls[r.page_id]
        assert r.verdict == verdict.get(r.rule, "allow")


def test_url_rules(spark):
    ship(spark)
    urls = {1: "http://WWW.Example.com/en/x?q#f", 2: "https://m.example.com/en/", 3: "http://a.net/es/1", 4: "http://casino-win.org", 5: None,
            6: "no address", 7: "http://notexample.com/en/", 8: "http://a.net/ES/1"}
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in url_filters.judge(pages, URL_RULES).collect()} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/es/", "block"), 4: (None, "block"),
        5: (None, "allow"), 6: (None, "allow"), 7: ("com/", "allow"), 8: (None, "allow")}


def test_languages_of_texts_that_taught_nothing(spark, data_dir):
    docs = read(spark, os.path.join(data_dir, "sf0.01"), "documents").where("lang is not null and n_chars >= 40")
    half = F.pmod(F.xxhash64("text"), F.lit(2))  # copies of a text are on one side
    found = language_id.identify(docs.where(half == 1), language_id.fit(docs.where(half == 0)), declared=None, host=None)
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert right >= 0.97


def test_rare_language_is_learnt(spark):
    ship(spark)
    rows = [(i, "the common words", "en") for i in range(3000)] + [(-1, "sjaldgæf orð", "is")]  # made up
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language_id.fit(docs, sample=10).languages == ["en", "is", language_id.UNKNOWN]


def test_languages_of_pages(spark, data_dir):
    page = '<!-- <p>no --><HTML class=x lang="en-GB"><script>var t="</p>"</script><nav>Menu</nav><p title="x">Fish &amp; chips</p>'  # made up
    rows = spark.createDataFrame([(1, "https://me@M.Example.com:80/de/", page), (2, None, None)], "page_id bigint, url string, html string")
    found = {r.page_id: ((r.text or "").split(), r.lang, r.host) for r in markup.read_pages(rows).collect()}
    assert found == {1: (["Fish", "&", "chips"], "en", "m.example.com"), 2: ([], None, None)}
    folder = os.path.join(data_dir, "sf0.001")
    judged = jobs.document_languages(spark, folder).collect()
    for name, column in (("documents", "doc_id"), ("pages", "page_id")):
        ids = [r[column] for r in judged if r[column] is not None]
        assert sorted(ids) == sorted(r[0] for r in read(spark, folder, name).select(column).collect())


def test_token_totals_take_each_batch_once(spark, scratch):
    counts = spark.createDataFrame([("a", "en", "v1", 1, 10, 3), ("a", "en", "v1", 1, 20, 5), (None, None, "v1", 1, 1, 1)],
                                   "source string, lang string, tokenizer string, n_documents bigint, n_chars bigint, n_tokens bigint")
    totals = Totals(spark, f"{scratch}/totals")
    assert totals.commit("first", counts) and not totals.commit("first", counts)
    totals.commit("second", removed(counts.where("n_chars <> 20")))
    assert [tuple(r)[3:] for r in totals.read().select(*counts.columns).collect()] == [(1, 20, 5)]


def test_interrupted_batch_can_be_sent_again(spark, scratch):
    counts = spark.createDataFrame([("a", "en", "v1", 8, 10, 3)], SCHEMA)
    totals = Totals(spark, f"{scratch}/totals")
    totals.commit("first", counts)
    (written,) = glob.glob(f"{scratch}/totals/changes/*--first")
    os.remove(f"{written}/_SUCCESS")  # as if the write had stopped before its end
    assert totals.read().count() == 0
    assert totals.commit("first", counts) and [r.n_documents for r in totals.read().collect()] == [8]
    totals.commit("second", revised(counts, counts.withColumn("n_tokens", F.lit(9))))
    assert [(r.n_documents, r.n_tokens) for r in totals.read().collect()] == [(8, 9)]
