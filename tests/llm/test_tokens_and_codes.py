"""SentencePiece encoding, aligned tokenizers and compressed vectors, against the library and brute force."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from tabfit.llm.alignment import align_tokenizers
from tabfit.llm.codebooks import compress_vectors, reassign
from tabfit.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from tabfit.llm.tokens import tokenizer_file

#: Odd texts: control strings, signs that stand for spaces, characters outside the vocabularies.
TEXTS = [
    None, "", " ", "a", " a  b \n cé𓀀<s> ", "▁x ▁", "ＡＢＣ㌔ é　x", "  trail  ", "\t\ttab\n", "ﾊﾞ ½ ﬁ̀",
    "<|endoftext|> </s> <0x41>", "the " * 2000, "the" * 3000, "It's we'll 'A', said N. N.",
]


@pytest.fixture(scope="module")
def files():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def spans(model: SentencePieceProcessor, text: str) -> list[tuple[int, int, int]]:
    return [(p.id, p.begin, p.end) for p in model.encode(text, return_type="proto").pieces]


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trimmed", [False, True])
def test_pieces_and_their_sources_are_the_librarys(files, workdir, rule, trimmed):
    model = SentencePieceProcessor(model_file=files[1]).serialized_model_proto()
    if rule:
        model += SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    with open(path := workdir + "/model", "wb") as file:
        file.write(model + bytes([3 << 3 | 2, 2, 4 << 3, trimmed]))
    own = PieceEncoder(path)
    for text in TEXTS[1:]:
        (ids,), (borders,) = own.encode([text])
        assert list(zip(ids.tolist(), borders[:-1], borders[1:], strict=True)) == spans(own.whole, text) if text else not len(ids)


def test_pieces_of_a_table(spark, files):
    rows = [(n % 9, text, "x") for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    library = SentencePieceProcessor(model_file=files[1])
    encoded = encode_pieces(docs, "doc_id", "text", files[1])
    got = Counter((r.doc_id, *r.ids, r.decoded) for r in decode_pieces(encoded, "ids", files[1]).collect())
    assert got == Counter((key, *(ids := library.encode(text or "")), library.decode(ids)) for key, text, _ in rows)
    assert encode_pieces(docs.limit(0), "doc_id", "text", files[1]).count() == 0


def aligned(rows, files):
    """Brute force: cut every text where tokens of both end, and count the linked ids."""
    words, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    words.encode_special_tokens = True
    texts, counts = [], Counter()
    for key, text in rows:
        whole, sides = " " + (text or ""), ([], [])
        for token, (start, end) in zip(*(lambda e: (e.ids, e.offsets))(words.encode(whole, add_special_tokens=False)), strict=True):
            sides[0].append((token, start, end))
        for token in pieces.encode(text or ""):
            name = pieces.id_to_piece(token)
            size = 1 if pieces.is_byte(token) else len(name.replace("▁", " "))
            start = sides[1][-1][2] if sides[1] else 0
            sides[1].append((token, start, start + size))
        ends = [{end: token for token, _, end in side} for side in sides]
        cuts = sorted(ends[0].keys() & ends[1].keys()) if text else []
        groups, links, start = [], [(ends[0][c], ends[1][c]) for c in cuts], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(t) for t, _, end in side if start < end <= cut) for side in sides))
            start = cut
        counts.update(links)
        texts.append((key, len(sides[0]) if text else 0, len(sides[1]), ";".join(groups), links))
    best = defaultdict(int)
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return Counter(
        (key, a, b, len(links), hashlib.sha256(groups.encode()).hexdigest() if groups else "", len(links),
         sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
        for key, a, b, groups, links in texts
    )


def test_alignment_matches_brute_force(spark, files):
    # plain letters, so that characters and bytes are the same in the brute-force version
    rows = [(n, text) for n, text in enumerate(TEXTS) if text is None or text.isascii()]
    rows += [(50 + n, f"Tokenization of unbelievably {'long' * n} words, the same {n}.") for n in range(40)] + [(50, "again"), (None, "x")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, run int")
    found = align_tokenizers(docs.repartition(5), "doc_id", "text", *files)
    assert Counter(map(tuple, found.collect())) == aligned(rows, files)
    assert align_tokenizers(docs.limit(0), "doc_id", "text", *files).count() == 0


def test_texts_that_a_tokenizer_changes_have_no_tokens(spark, files):
    docs = spark.createDataFrame([(1, "a ▁ sign"), (2, "é𓀀 fine")], "doc_id long, text string")
    got = {r.doc_id: r for r in align_tokenizers(docs, "doc_id", "text", *files).collect()}
    assert tuple(got[1]) == (1, 0, 0, 0, "", 0, 0, 0)
    assert got[2].n_groups > 2 and len(got[2].groups_sha256) == 64


def nearest_entries(parts, entries):
    far = ((parts[:, None] - entries) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


@pytest.mark.parametrize("spread", [5, 500, 1 << 27])
def test_rings_lose_no_nearer_entry(spread):
    rng = np.random.default_rng(spread)
    parts, entries = rng.integers(-spread, spread, (3000, 3)), rng.integers(-spread, spread, (90, 3))
    entries[40:45] = entries[3]
    now = np.zeros(len(parts), np.int64)
    for _ in range(3):
        now, far = reassign(parts, entries, now)
        assert all(map(np.array_equal, (now, far), nearest_entries(parts, entries)))
        entries = entries + rng.integers(-2, 3, entries.shape)
        now = rng.permutation(now)


def test_codes_match_plain_k_means(spark):
    rng = np.random.default_rng(3)
    rows = [(n, v.tolist(), n % 3) for n, v in enumerate(rng.standard_normal((400, 8)))]
    rows += [(900 + n, rows[0][1], None) for n in range(50)]
    odd = [(-1, None, 0), (-2, [], 0), (-3, [1.0] * 7 + [None], 0), (-4, [float("nan")] * 8, 0), (-5, [float("inf")] * 8, 0), (999, [1.0] * 4, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, codes int").repartition(4)
    coded, books = compress_vectors(frame, "vec_id", "embedding", entries=20)
    parts = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(np.int64).reshape(-1, 4, 2)
    want = parts[:20].transpose(1, 0, 2).copy()
    for last in [False] * 4 + [True]:
        found = [nearest_entries(parts[:, n], want[n]) for n in range(4)]
        for n, (codes, _) in enumerate(found if not last else []):
            for entry in set(codes.tolist()):
                want[n, entry] = parts[codes == entry, n].sum(axis=0) // (codes == entry).sum()
    assert np.array_equal(books, want)
    codes, error = np.stack([c for c, _ in found], axis=1).tolist(), sum(far for _, far in found).tolist()
    got = {r.row.vec_id: (r.codes, r.error) for r in coded.collect()}
    assert got == {key: (c, e) for (key, _, _), c, e in zip(rows, codes, error, strict=True)}
    empty, books = compress_vectors(frame.limit(0), "vec_id", "embedding")
    assert empty.count() == 0 and not books.size
