"""Operators on whole texts, against brute-force versions on small made-up corpora."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark import TaskContext

from tabfit.llm.components import connected
from tabfit.llm.fingerprints import BITS, cover, near_duplicates, near_links
from tabfit.llm.latent import latent_space
from tabfit.llm.languages import fit_languages, label_languages
from tabfit.llm.leaks import _blocks, _passages, common_words, find_leaks
from tabfit.llm.shards import balanced_shards
from tabfit.llm.suffixes import SUFFIX, _anchored, leading_words, multikey_order, remove_repeats
from tabfit.llm.toxicity import STATES, clause_features, fit_toxicity, grammar, score_toxicity
from tabfit.llm.transducers import Machine, joined

#: Columns whose names operators use themselves; they must not get in the way.
EXTRA = "bits long, size int, doc string, shard int"


def prose(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    """Made-up words in lines."""
    made = ("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(words))
    return "".join(word + rng.choice("     \n") for word in made)


def table(spark, texts):
    rows = [(key, text, 1, None, "x", 2) for key, text in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}")


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeated rows and odd texts."""
    rng = random.Random(5)
    out = [prose(rng, rng.randint(1, 400)) for _ in range(40)]
    shared = prose(rng, 60)
    out += [out[0]] * 5 + [out[1] + " more", prose(rng, 50) + shared, shared + prose(rng, 9), "É" * 150 + shared[:190]]
    out += [None, "", " \n ", "one", "two words", "ab " * 300, "ab " * 250, out[2].upper(), "é" * 300, shared]
    return [*enumerate(out), (7, out[7]), (3, None)]


def roots(keys, linked):
    """Smallest key reachable from each, by plain search."""
    found = {}
    for start in sorted(set(keys)):
        todo = [start]
        while todo:
            key = todo.pop()
            if key not in found:
                found[key] = start
                todo += [other for other in set(keys) if linked(key, other)]
    return found


def test_near_duplicates_match_brute_force(spark, texts):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    marks = {}
    for key, text in texts:
        marks.setdefault(key, []).append(bits(text))
    want = roots(marks, lambda a, b: any((x ^ y).bit_count() <= 3 for x in marks[a] for y in marks[b]))
    got = near_duplicates(table(spark, texts), "doc_id", "text").collect()
    assert len(got) == len(texts)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (key, f"{bits(text):016x}", want[key]) for key, text in texts
    }
    assert near_duplicates(table(spark, []), "doc_id", "text").count() == 0


def test_masks_cover_every_choice_of_bits():
    rng = random.Random(1)
    masks = cover((1 << BITS) - 1, 3)
    for _ in range(2000):
        differing = sum(1 << b for b in rng.sample(range(BITS), 3))
        assert any(not mask & differing for mask in masks)


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(2)
    bits = list({5 << 50 ^ sum(1 << b for b in rng.sample(range(20), 4)) for _ in range(300)})
    rows = spark.createDataFrame(list(enumerate(bits)), "id long, bits long")
    got = {r.node: r.component for r in connected(near_links(rows, 3, bucket_rows=5), "a", "b").collect()}
    want = roots(range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    assert {key: got.get(key, key) for key in want} == want


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(None, 1), (90, 90)], "a long, b long")
    assert {tuple(r) for r in connected(links, "a", "b").collect()} == {(n, 0) for n in range(41)}


def test_repeats_match_brute_force(spark, texts):
    data = [(key, (text or "").encode()) for key, text in texts]
    seen = Counter(text[i : i + 200] for _, text in data for i in range(len(text) - 199))
    want = Counter()
    for key, text in data:
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = True
        runs = int((covered[:-1] & ~covered[1:]).sum())
        kept = bytes(b for b, gone in zip(text, covered, strict=False) if not gone)
        want[key, len(text), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    got = remove_repeats(table(spark, texts), "doc_id", "text").collect()
    digest = lambda r: hashlib.sha256(r.kept).hexdigest()
    assert Counter((r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, digest(r)) for r in got) == want
    assert remove_repeats(table(spark, []), "doc_id", "text").count() == 0


def test_repeats_do_not_depend_on_the_number_of_ranges(spark, texts, monkeypatch):
    fields = ["row.doc_id", "n_removed", "n_spans", "kept"]
    few = remove_repeats(table(spark, texts), "doc_id", "text").select(fields).collect()
    monkeypatch.setattr("tabfit.llm.suffixes.RANGE_ROWS", 20)
    many = remove_repeats(table(spark, texts), "doc_id", "text").select(fields).collect()
    assert sorted(many, key=repr) == sorted(few, key=repr) and any(row.n_removed for row in few)


def test_multikey_order_sorts_by_all_keys():
    rng = np.random.default_rng(0)
    keys = [rng.integers(0, 5, 500) for _ in range(3)]
    order = multikey_order(*keys)
    ranked = list(zip(*(key[order].tolist() for key in keys), strict=True))
    assert ranked == sorted(ranked)


def test_suffixes_are_in_byte_order_within_and_across_ranges(spark):
    rng = random.Random(16)
    shared = prose(rng, 40)
    docs = [(n, (prose(rng, 300) + shared * (n % 3)).encode()) for n in range(30)]
    named = [(str(n).encode(), text) for n, text in docs]
    suffixes = spark.createDataFrame(named, "doc binary, text binary").mapInArrow(_anchored(200), SUFFIX)

    def ranked(batches):
        own = pa.Table.from_batches([batch for batch in batches if len(batch)])
        heads = own["head"].take(pa.array(multikey_order(*leading_words(own["head"]))))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()] * len(own), pa.int32()), "head": heads.combine_chunks()})

    dealt = suffixes.repartitionByRange(5, "head", "tail", "doc", "at").mapInArrow(ranked, "part int, head binary")
    got = [(r.part, bytes(r["head"])) for r in dealt.collect()]
    texts = dict(docs)
    assert len({part for part, _ in got}) == 5 and [head for _, head in got] == sorted(head for _, head in got)
    assert all(any(head in text for text in texts.values()) for _, head in got[::50])


@pytest.mark.parametrize("part_bytes", [2_000, 128 << 20])
def test_shards_are_even_and_slots_gapless(spark, texts, monkeypatch, part_bytes):
    monkeypatch.setattr("tabfit.llm.shards.PART_BYTES", part_bytes)
    docs = [(key, text) for key, text in texts] + [(1000 + n, "copy of one text") for n in range(500)]
    got = balanced_shards(table(spark, docs), "doc_id", "text", shards=4).collect()
    assert sorted(r.size for r in got) == sorted(len((text or "").encode()) + 1 for _, text in docs)
    sums = Counter()
    for row in got:
        sums[row.shard] += row.size
    largest = max(row.size for row in got)
    assert max(sums.values()) - min(sums.values()) <= 2 * largest
    for shard in sums:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert balanced_shards(table(spark, []), "doc_id", "text").count() == 0


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": "abcde", "bb": "defgh", "ru": "абвгд"}
    rows = [(n, prose(rng, 40, letters), lang) for n, (lang, letters) in enumerate([*kinds.items()] * 60)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id")
    first, second = prose(rng, 60, "abcde"), prose(rng, 20, "абвгд")
    asked = [(n, prose(rng, 30, letters)) for n, letters in enumerate(kinds.values())]
    asked += [(3, first + second), (4, None), (5, "12 -- 34"), (6, "")]
    got = {r.doc_id: r for r in label_languages(table(spark, asked), model, "doc_id", "text").collect()}
    assert [got[n].lang_pred for n in range(7)] == ["aa", "bb", "ru", "aa", "und", "und", "und"]
    assert [s.lang for s in got[3].spans] == ["aa", "ru"]
    assert got[3].spans[1].start == len(first)
    assert got[4].score == 0 and not got[4].spans
    untrained = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"), "text", "lang", "doc_id")
    assert {r.lang_pred for r in label_languages(table(spark, asked), untrained, "doc_id", "text").collect()} == {"und"}


def test_a_text_is_labelled_alike_beside_any_other(spark):
    rng = random.Random(14)
    kinds = {f"l{n}": "".join(rng.sample("abcdefghijkl", 5)) for n in range(5)}
    rows = [(n, prose(rng, 30, letters), lang) for n, (lang, letters) in enumerate([*kinds.items()] * 30)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id")
    asked = [(n, prose(rng, rng.randint(1, 2), "abcdefghijkl").strip(" \n") + " " * (n % 3)) for n in range(150)]
    asked += [(200, "   "), (201, ""), (202, "  cd")]
    orders = [asked, asked[::-1], rng.sample(asked, len(asked))]
    first, *others = ({tuple(r) for r in label_languages(table(spark, own).coalesce(1), model, "doc_id", "text")
                       .select("doc_id", "lang_pred", "score").collect()} for own in orders)
    assert all(first == other for other in others)


def test_more_languages_than_a_byte_can_number(spark):
    rng = random.Random(15)
    rows = [(n, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) + " ", f"l{n:03}") for n in range(300)]
    docs = spark.createDataFrame([(n, text * 9, lang) for n, text, lang in rows], "doc_id long, text string, lang string")
    model = fit_languages(docs, "text", "lang", "doc_id")
    got = {r.doc_id: r.lang_pred for r in label_languages(docs, model, "doc_id", "text").collect()}
    assert sum(got[n] == lang for n, _, lang in rows) > 290


def test_toxicity_of_held_out_texts(spark):
    # the insults are made up for the test
    rng = random.Random(4)
    made = [(n, prose(rng, 60) + (" you zzorgling. " if n % 4 == 0 else " ") + prose(rng, 20), int(n % 4 == 0)) for n in range(400)]
    rows = spark.createDataFrame(made[:300], "doc_id long, text string, toxic int")
    model = fit_toxicity(rows, "text", "toxic", "doc_id")
    asked = [(n, text) for n, text, _ in made[300:]] + [(900, None), (901, "")]
    got = {r.doc_id: r.score for r in score_toxicity(table(spark, asked), model, "doc_id", "text").collect()}
    assert all((got[n] >= 0.3) == bool(toxic) for n, _, toxic in made[300:])
    assert max(got[900], got[901]) < 0.3
    assert fit_toxicity(rows.limit(0), "text", "toxic", "doc_id").insults == {}


def test_texts_that_share_common_words_all_count(spark):
    # the insult is made up for the test
    rng = random.Random(10)
    common = [f"word{n}" for n in range(40)]
    texts = [" ".join(rng.sample(common, 40)) + (" you zzorgling" if n % 2 else "") for n in range(60)]
    rows = [(n, text, n % 2) for n, text in enumerate(texts)]
    # near copies of one text still count once
    rows += [(100 + n, " ".join(f"copied{at}" for at in range(300)), 1) for n in range(50)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), "text", "toxic", "doc_id")
    assert "zzorgli" in model.insults and "copied1" not in model.insults


def test_clause_grammar_tells_states_apart():
    # the insult is made up for the test
    clauses = grammar({"zzor": 2.0})
    texts = {"zzorg": "", "you zzorg": "aimed", "you not zzorg": "aimed negated", "he said you zzorg": "aimed reported", "said. zzorg": ""}
    for text, watched in texts.items():
        found = clause_features(text, clauses)
        assert {*STATES[int(np.argmax(found[: len(STATES)]))].split("+")} - {"plain"} == {*watched.split()}


def test_threats_match_in_all_their_forms():
    clauses = grammar({})
    for word in ("kill", "kills", "killed", "killing", "tötet", "vernichten", "mataré", "détruire"):
        assert sum(clause_features(f"you {word}", clauses)[len(STATES) : -2]) > 0, word
    assert not any(clause_features("your skills, a killjoy and the dice", clauses))


def test_composed_machines_do_what_each_does_alone():
    rng = random.Random(17)
    machines = [Machine("0", {("0", "a"): "1", ("1", "b"): "0"}), Machine("x", {("x", "b"): "y", ("y", "c"): "z"})]
    whole = joined(*machines)
    states, together = [m.start for m in machines], whole.start
    for sign in rng.choices("abcd", k=500):
        states = [m.arcs.get((state, sign), state) for m, state in zip(machines, states, strict=True)]
        together = whole.arcs.get((together, sign), together)
        assert together == "+".join(states)


def test_scores_do_not_depend_on_partitions(spark):
    # the insult is made up for the test
    rng = random.Random(18)
    made = [(n, prose(rng, 30) + (" you zzorgling. " if n % 4 == 0 else " "), int(n % 4 == 0)) for n in range(200)]
    made += [(500 + n, made[n % 8][1] + "again" * (n % 3), made[n % 8][2]) for n in range(60)]
    scores = []
    for parts in (1, 7):
        rows = spark.createDataFrame(made, "doc_id long, text string, toxic int").repartition(parts)
        model = fit_toxicity(rows, "text", "toxic", "doc_id")
        scores.append({r.doc_id: r.score for r in score_toxicity(rows, model, "doc_id", "text").collect()})
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_leaks_and_paraphrases_are_found(spark):
    rng = random.Random(6)
    items = [(n, prose(rng, 40)) for n in range(30)] + [(30, None), (31, "")]
    words = items[3][1].split()
    changed = " ".join(w if n % 6 else "other" for n, w in enumerate(words))
    docs = [(n, prose(rng, 300)) for n in range(30)]
    docs += [(50, prose(rng, 90) + items[1][1].upper() + prose(rng, 90)), (51, prose(rng, 70) + changed), (52, None), (53, "")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(table(spark, docs), "doc_id", "text", bench, "item_id", "text").collect()}
    assert got == {(50, 1), (51, 3)}
    assert find_leaks(table(spark, docs), "doc_id", "text", bench.limit(0), "item_id", "text").count() == 0
    assert common_words(list("abcde"), list("xaybzcq")) == 3


def test_leaks_are_found_among_many_passages(spark):
    rng = random.Random(8)
    items = [(n, prose(rng, 40)) for n in range(1500)]
    docs = []
    for n in range(0, 1500, 50):
        words = items[n][1].split()
        changed = " ".join("other" if at % 10 in (1, 4, 7) else word for at, word in enumerate(words))
        docs += [(n, prose(rng, 90) + items[n][1] + prose(rng, 90)), (n + 1, prose(rng, 90) + changed + " " + prose(rng, 90))]
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = find_leaks(table(spark, docs), "doc_id", "text", bench, "item_id", "text")
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n - n % 50) for n, _ in docs}


def test_latent_space_is_that_of_a_plain_svd(spark):
    rng = np.random.default_rng(4)
    texts = [(rng.integers(0, 60, 30).tolist(), rng.uniform(0.5, 2, 30).tolist()) for _ in range(200)]
    matrix = np.zeros((len(texts), 60))
    for row, (terms, weights) in enumerate(texts):
        np.add.at(matrix[row], terms, weights)
    # a few strong directions among many weak ones
    rows = spark.createDataFrame([([*terms, *range(5)], [*weights, *(9.0 * (n % k == 0) for k in range(2, 7))]) for n, (terms, weights) in enumerate(texts)],
                                 "terms array<int>, weights array<double>").repartition(3)
    matrix[:, :5] += [[9.0 * (n % k == 0) for k in range(2, 7)] for n in range(len(texts))]
    strongest = np.linalg.svd(matrix)[2][:5]
    found = latent_space(rows, 60, 5)
    assert np.allclose(found.T @ found, np.eye(5), atol=1e-3)
    assert np.linalg.norm(strongest @ found) ** 2 > 4.99


def leaks_by_brute_force(docs, items, least=0.6):
    """All pairs where some stretch of the text, as long as twice the passage, holds most of its words in order."""
    def common(one, other):
        row = [0] * (len(other) + 1)
        for word in one:
            row = [0, *row[1:]] if not other else _next_row(row, word, other)
        return row[-1]

    def _next_row(above, word, other):
        now = [0]
        for at, its in enumerate(other):
            now.append(above[at] + 1 if word == its else max(now[-1], above[at + 1]))
        return now

    words = {key: (text or "").lower().split() for key, text in [*docs]}
    found = set()
    for item, text in items:
        own = (text or "").lower().split()
        for key, its in words.items():
            starts = range(0, max(1, len(its) - len(own) + 1), max(1, len(own) // 2))
            if own and any(common(own, its[s : s + 2 * len(own)]) >= least * len(own) for s in starts):
                found.add((key, item))
    return found


def test_leaks_match_brute_force(spark):
    rng = random.Random(12)
    items = [(n, prose(rng, rng.randint(15, 50))) for n in range(12)]
    docs = []
    for n, (_, text) in enumerate(items * 2):
        words = text.split()
        kept = 1 - 0.15 * (n % 7)
        docs.append((n, prose(rng, 80) + " ".join(w if rng.random() < kept else "other" for w in words) + " " + prose(rng, 80)))
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(table(spark, docs), "doc_id", "text", bench, "item_id", "text").collect()}
    sure, possible = (leaks_by_brute_force(docs, items, least) for least in (0.7, 0.6))
    # between the two, it matters which stretches are looked at, and whether the answer is among the changed words
    assert len(sure) > 10 and got <= possible
    assert len(sure - got) <= 1


def test_passages_come_to_the_driver_in_blocks(spark):
    rng = random.Random(9)
    items = [(n, prose(rng, 100)) for n in range(200)]
    bench = spark.createDataFrame(items, "item_id int, text string")
    blocks = list(_blocks(_passages(bench, "item_id", "text", None), 100))
    assert len(blocks) == -(-sum(map(len, blocks)) // 100) and max(map(len, blocks)) < 150
    assert {name for block in blocks for name, _, _ in block} == set(range(200))
    docs = table(spark, [(n, text) for n, text in items[:20]])
    found = find_leaks(docs, "doc_id", "text", bench, "item_id", "text", block=100)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n) for n in range(20)}
