"""Document operators against plain versions of their definitions, on small tables
with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm.line_dedup import PerfectHash, drop_shared_lines
from creditlens.llm.near_duplicates import dart_signatures, near_duplicate_groups
from creditlens.llm.packing import TextEncoder, pack_documents
from creditlens.llm.pseudo_likelihood import LEAVES, SIDES, CorpusModel, WindowNetwork, _rare_words, score_documents, train_model
from creditlens.llm.quality_classifier import grade_documents
from creditlens.llm.quality_rules import quality_verdicts
from creditlens.llm.segmentation import PieceLattice, Segmenter, decode_documents, segment_documents

BLANKS = "[\x20\x09-\x0d]"


def tokenizer(name):
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_of_the_quality_rules(odd_documents):
    found = quality_verdicts(odd_documents)
    assert Counter(found.columns).most_common(1)[0][1] == 1
    rows = found.collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        text = r.text or ""
        words = [w for w in re.split(f"{BLANKS}+", text) if w]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.sub(BLANKS, "", x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_shared_lines_stay_in_the_last_document(odd_documents):
    def key(line):
        return re.sub(f"^{BLANKS}+|{BLANKS}+$", "", line).translate({c: c + 32 for c in range(65, 91)})

    given = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    holders = defaultdict(set)
    for doc_id, text in given:
        for line in text.split("\n"):
            holders[key(line)].add(-(2**63) if doc_id is None else doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    assert gone
    want = Counter()
    for doc_id, text in given:
        lines = text.split("\n")
        kept = [x for x in lines if gone.get(key(x), doc_id) == doc_id]
        want[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = drop_shared_lines(odd_documents)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == want


def test_perfect_hash_gives_each_key_a_slot_of_its_own():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (5000, 2))
    keys[:50, 0] = 7
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(5000))
    assert PerfectHash(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]


def runs(text):
    words = (text or "").lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_near_duplicates_equal_all_pairs(spark, odd_documents):
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(odd_documents).collect()}
    sets = [(r.doc_id, runs(r.text)) for r in odd_documents.collect() if r.doc_id is not None]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and len(x & y) >= 0.8 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert found == group | {None: None}
    assert found[14] == found[15] == 0 or found[15] == 14


def test_dart_signatures_estimate_weighted_similarity():
    a = np.arange(1000, dtype=np.uint64) * np.uint64(977)
    b = np.concatenate([a[:900], a[:100] + np.uint64(1)])
    x, y = np.repeat([1.0, 2.5], 500), np.concatenate([np.repeat([1.0, 2.5], [500, 400]), np.ones(100)])
    one, two = dart_signatures(np.concatenate([a, b]), np.concatenate([x, y]), np.repeat([0, 1], 1000), 2, 20_000)
    shared = x[:900].sum()
    assert abs((one == two).mean() - shared / (x.sum() + y.sum() - shared)) < 0.015


def test_packed_pieces_give_the_documents_again(odd_documents):
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"))
    want = Counter((r.doc_id, tuple([*encoder.whole.encode(r.text or "", add_special_tokens=False).ids, 1]))
                   for r in odd_documents.collect())
    pieces, windows, parts = pack_documents(odd_documents).collect(), defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        windows[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id, p.doc_tokens].append((p.start, ids.tolist()))
    for spans in windows.values():
        spans.sort()
        assert [at for at, _ in spans] == np.cumsum([0, *(n for _, n in spans)])[:-1].tolist()
    assert sum(sum(n for _, n in spans) < 2048 for spans in windows.values()) <= 1
    ids = Counter()
    for (doc_id, size), own in parts.items():
        copies = sum(len(x) for _, x in own) // size
        own = sorted(own)
        if copies == 1:
            ids[doc_id, tuple(i for _, x in own for i in x)] += 1
        else:
            assert sum(len(x) for _, x in own) == copies * size
            ids[doc_id, next(k[1] for k in want if k[0] == doc_id and len(k[1]) == size)] += copies
    assert ids == want


def test_related_documents_share_sequences_in_large_tables(spark, monkeypatch):
    random.seed(8)
    monkeypatch.setattr("creditlens.llm.packing.DOCUMENTS_PER_SHARD", 50)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = ["".join(random.choices(letters, k=6)) for _ in range(60 * 15)]
    texts = [" ".join(random.choices(names[i % 60 * 15 :][:15] + ["the", "and", "of"], k=80)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    topics = defaultdict(list)
    for p in pack_documents(docs).collect():
        topics[p.sequence_id].append(p.doc_id % 60)
    alike = sum(Counter(x).most_common(1)[0][1] for x in topics.values())
    assert alike > 0.6 * sum(map(len, topics.values()))


def test_words_are_encoded_as_in_whole_texts():
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"))
    texts = ["a  b   c\n d  ", " x", "", "<|endoftext|> hi", "it's \x1c y\n\n\nz ", "\n a", "x\r\n y", "é  ü 12 3!!", "\0 a b"]
    for text in texts:
        assert np.frombuffer(encoder(text), np.uint16).tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["the cat sat", " of  é x", "ab\nc d "])
def test_n_best_segmentations_equal_all_segmentations(text):
    segment = Segmenter(tokenizer("piece_bpe_32k.model"), 4)
    lattice, marked = segment.lattice, "▁" + text.replace(" ", "▁")
    ends = [[], *(list(lattice.ending(marked, i)) for i in range(1, len(marked) + 1))]

    def every(end):
        return [(a + own, b + ids) for start, ids, own in ends[end] for a, b in every(start)] if end else [(0.0, ())]

    best = sorted(every(len(marked)), reverse=True)[:4]
    assert np.allclose([x for x, _ in lattice.n_best(marked, 4)], [x for x, _ in best])
    ids, score, others, changes, exact = segment(text)
    assert np.allclose([score, *others], [x for x, _ in best])
    scores, first = {b: a for a, b in every(len(marked))}, np.frombuffer(ids, np.int32).tolist()
    found = [tuple(first)]
    for changed in changes:
        way = list(first)
        for start, length, new in reversed(changed):
            way[start : start + length] = new
        found.append(tuple(way))
    assert len(set(found)) == len(best) and np.allclose([scores[x] for x in found], [score, *others])
    assert exact and lattice.decode(np.frombuffer(ids, np.int32).tolist()) == text


def test_segments_decode_to_the_texts(odd_documents):
    segments = segment_documents(odd_documents)
    assert all(r.round_trip and r.n_pieces == len(r.ids) for r in segments.collect())
    want = Counter((r.doc_id, r.text or "") for r in odd_documents.collect())
    assert Counter(tuple(r) for r in decode_documents(segments).collect()) == want
    assert isinstance(PieceLattice(tokenizer("piece_bpe_32k.model")).least, float)


def test_likelihood_prefers_text_like_the_corpus(spark, odd_documents):
    random.seed(3)
    names = [f"w{i}" for i in range(40)]
    texts = [" ".join(names[(start + k) % 40] for k in range(200)) for start in random.choices(range(40), k=300)]
    mixed = [" ".join(random.sample(x.split(), 200)) for x in texts[:20]]
    docs = spark.createDataFrame([*enumerate(texts), *((1000 + i, x) for i, x in enumerate(mixed))], "doc_id long, text string")
    found = {r.doc_id: r.mean_log_likelihood for r in score_documents(docs).collect()}
    assert min(found[i] for i in range(300)) > max(found[i] for i in range(1000, 1020)) + 0.5
    odd = score_documents(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert all((r.mean_log_likelihood is None) == (r.n_words == 0) and r.log_likelihood <= 0 for r in odd)


def test_unseen_words_score_below_clean_text(spark, monkeypatch):
    random.seed(4)
    names = [f"w{i}" for i in range(9000)]
    texts = [" ".join(random.choices(names, k=200)) for _ in range(300)]
    unknown = [" ".join(f"zq{i}x{k}" for k in range(200)) for i in range(10)]  # made-up gibberish
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    both = docs.unionAll(spark.createDataFrame([(1000 + i, x) for i, x in enumerate(unknown)], docs.schema))
    model = train_model(docs)
    found = {r.doc_id: r.mean_log_likelihood for r in score_documents(both, model).collect()}
    assert min(found[i] for i in range(300)) > max(found[i] for i in range(1000, 1010)) + 1
    # Counts that tasks look up and counts that are joined give the same scores.
    monkeypatch.setattr("creditlens.llm.pseudo_likelihood.KNOWN", 500)
    counts = model.others.unionAll(spark.createDataFrame(
        list(zip(model.rare.words.view(np.int64).tolist(), model.rare.counts.tolist())), "word long, n long"))
    _, rare, others = _rare_words(counts)
    assert len(rare.words) <= 500 < others.count()
    joined = {r.doc_id: r.mean_log_likelihood for r in score_documents(both, CorpusModel(model.network, rare, others)).collect()}
    assert joined == pytest.approx(found)


def test_likelihood_learns_from_whole_documents(spark):
    random.seed(6)
    names = [f"w{i}" for i in range(40)]
    starts = [random.choices([f"v{i}" for i in range(40)], k=64) for _ in range(320)]
    ends = [[names[(i + k) % 40] for k in range(120)] for i in range(300)]
    ends += [random.sample(x, 120) for x in ends[:20]]
    docs = spark.createDataFrame([(i, " ".join(a + b)) for i, (a, b) in enumerate(zip(starts, ends))], "doc_id long, text string")
    found = {r.doc_id: r.mean_log_likelihood for r in score_documents(docs).collect()}
    assert min(found[i] for i in range(300)) > max(found[i] for i in range(300, 320)) + 0.5


def test_likelihoods_split_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return " ".join(f"w{(i * k) % 50}" for k in range(60))

    found = score_documents(spark.range(40).select(F.col("id").alias("doc_id"), text("id").alias("text"))).collect()
    assert {r.n_words for r in found} == {60} and len(found) == 40
    assert read.value == 40


def test_grades_of_unseen_documents(spark, odd_documents):
    random.seed(5)
    # Made-up ratings: "vile" marks harmful texts, "###" poor ones.
    kinds = [random.choice("hpg") for _ in range(600)]
    plain = [" ".join(random.choices([f"word{i}" for i in range(200)], k=60)) for _ in kinds]
    texts = [{"h": f"{x} vile", "p": x.replace(" ", "### "), "g": x}[k] for k, x in zip(kinds, plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = [(i, int(k == "g"), int(k == "h")) for i, k in enumerate(kinds[:400])] + [(1, None, 0), (None, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.grade for r in grade_documents(docs, labels).collect()}
    right = [found[i].kept == (kinds[i] == "g") for i in range(400, 600)]
    assert np.mean(right) > 0.95
    odd = grade_documents(odd_documents, labels)
    assert odd.count() == odd_documents.count() and odd.columns == [*odd_documents.columns, "grade"]
    assert not any(r.grade.kept for r in odd.where("trim(coalesce(text, '')) = ''").collect())


def test_empty_tables(odd_documents, spark):
    none = odd_documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (quality_verdicts(none), drop_shared_lines(none), near_duplicate_groups(none), pack_documents(none),
                  segment_documents(none), score_documents(none), grade_documents(none, labels)):
        assert found.count() == 0


def test_words_as_long_as_texts_are_segmented():
    letters = random.Random(2)
    segment = Segmenter(tokenizer("piece_bpe_32k.model"), 4)
    # The last letters are in no longer piece, so there is only one way.
    for alphabet, size, more in (("abcdefghijklmnopqrstuvwxyz0123456789+/", 100_000, 3), ("a", 30_000, 3), ("\u4e2d\u6587\u5b57", 30_000, 0)):
        text = "".join(letters.choices(alphabet, k=size))
        ids, score, others, changes, exact = segment(text)
        assert exact and len(others) == len(changes) == more and [score, *others] == sorted([score, *others], reverse=True)
        assert segment.lattice.decode(np.frombuffer(ids, np.int32).tolist()) == text
    assert not segment.words and not segment.others


def test_direct_token_ids_equal_the_tokenizers():
    encoder, letters = TextEncoder(tokenizer("byte_bpe_50k.json")), random.Random(3)
    alphabet = " \t\n\r\x0b\u00a0\u3000\x85 ab's\u00e91\u0663.,#_\u0301\u200b\U0001f600"
    texts = ["".join(letters.choices(alphabet, k=letters.randrange(40))) for _ in range(3000)] + [f"a {encoder.special[0]} b", ""]
    for text in texts:
        assert np.frombuffer(encoder(text), np.uint16).tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


def test_line_removal_keeps_columns_of_any_name(spark):
    shared = "this line stands in very many of the documents here"
    rows = [(i, f"{shared}\nown {i}", f"a{i}", f"b{i}", f"c{i}", f"d{i}", f"e{i}") for i in range(6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _id string, _key string, _drop string, own string, _own string")
    for r in drop_shared_lines(documents).collect():
        assert tuple(r)[2:7] == rows[r.doc_id][2:] and r.n_dropped == (r.doc_id < 5)


def test_network_probabilities_equal_a_plain_sum():
    rng = np.random.default_rng(4)
    network = WindowNetwork.from_counts(np.arange(50, dtype=np.uint64), np.arange(50, 0, -1), np.ones(64))
    text = np.concatenate([[LEAVES] * 2, rng.integers(0, LEAVES, 30), rng.integers(0, 50, 30), [LEAVES] * 2])
    at = rng.permutation(np.arange(2, 62))

    def plain(place):
        hidden = np.append(np.tanh(sum(network.near[i][text[place + side]].astype(float) for i, side in enumerate(SIDES))), 1)
        groups, leaves = np.exp(network.groups @ hidden), np.exp(network.leaves @ hidden)
        return (groups[:, None] / groups.sum() * leaves / leaves.sum(axis=1, keepdims=True)).ravel()

    assert abs(plain(5).sum() - 1) < 1e-9
    before = network.log_probabilities(text, at)
    assert np.allclose(before, [np.log(plain(i)[text[i]]) for i in at], atol=1e-4)
    seen = [np.zeros_like(x) for x in network.weights()]
    for _ in range(20):
        network.train(text, at, seen)
    assert network.log_probabilities(text, at).mean() > before.mean() + 0.5
