"""The operators against brute-force versions, on small and odd texts made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import language_model
from clicklens.llm.elias_fano import EliasFano
from clicklens.llm.exact_duplicates import exact_duplicates
from clicklens.llm.line_duplicates import remove_repeated_lines
from clicklens.llm.mixing import mix_documents, mixing_plan, word_count
from clicklens.llm.near_duplicates import _sharing, near_duplicate_classes
from clicklens.llm.packing import pack_documents
from clicklens.llm.personal_data import find_personal_data
from clicklens.llm.quality import quality_scores
from clicklens.llm.toxicity import INSULTS, PATTERNS, Lexicon, clause_patterns, grammar, toxicity_scores
from clicklens.llm.vector_search import top_k_search

SCHEMA = "doc_id long, text string, source string, id long, class string, leader string"
BLANKS = "[\\x20\\x09-\\x0D]+"


def _texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "one", "a b  c", "a b\tc", "é ü \U0001f600 x", "same " * 3000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(60, 200))]
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return dict(enumerate(texts))


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    # columns named like the operators' own must not disturb them
    rows = [(i, t, [None, "b", "a", "c"][i % 4], -i, "x", "y") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _bag(text):
    words = [w for w in re.split(BLANKS, text or "") if w]
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_match_brute_force(docs, empty):
    bags = {i: _bag(t) for i, t in TEXTS.items()}
    group = {i: i for i in TEXTS}
    for a, b in itertools.combinations(TEXTS, 2):
        union = (bags[a] | bags[b]).total()
        if TEXTS[a] == TEXTS[b] or not union or (bags[a] & bags[b]).total() / union >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == group
    assert near_duplicate_classes(empty).collect() == []


def test_near_duplicates_finds_few_links_in_a_large_template_group(spark):
    # made-up letters: all are 0.78 alike, and three pairs share more of their own words (0.83)
    template = " ".join(f"t{i}" for i in range(354))
    own = {i: [f"o{i}x{k}" for k in range(50)] for i in range(1500)}
    linked = {700: 20, 1100: 333, 1499: 1498}
    for b, a in linked.items():
        own[b][:12] = own[a][:12]
    rows = [(i, f"{template} {' '.join(words)}") for i, words in own.items()]
    result = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert {r.doc_id: r.class_id for r in result.where("class_id <> doc_id").collect()} == {
        max(a, b): min(a, b) for b, a in linked.items()
    }


def test_texts_that_share_one_key_are_found_in_any_task(spark):
    # 2,000 pairs with one key in common, and as many texts alone, over many tasks
    rows = [(i, i, [10**9 + i, i // 2 if i < 4000 else -i]) for i in range(6000)]
    members = spark.createDataFrame(rows, "id long, class long, keys array<long>").repartition(97)
    assert sorted(r.id for r in _sharing(members).collect()) == list(range(4000))


def test_exact_duplicates_match_brute_force(docs, empty):
    normal = {i: re.sub(BLANKS, " ", t or "") for i, t in TEXTS.items()}
    for row in exact_duplicates(docs).collect():
        equal = [i for i in normal if normal[i] == normal[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(equal), len(equal), row.doc_id == min(equal))
        assert row.text_sha256 == hashlib.sha256(normal[row.doc_id].encode()).hexdigest()
    assert exact_duplicates(empty).collect() == []


def _without_repeats(texts, min_words):
    seen, out = {}, {}
    for doc, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        full = [(i, x.strip()) for i, x in enumerate(lines) if x.strip()]
        cut = set()
        for a, b in itertools.combinations(range(len(full) + 1), 2):
            run = tuple(x for _, x in full[a:b])
            if sum(len(x.split()) for x in run) >= min_words:
                first, last = seen.setdefault(run, (doc, full[b - 1][0]))
                begin = full[a][0]
                if (first, last) != (doc, full[b - 1][0]):
                    cut |= set(range(max(begin, last + 1) if first == doc else begin, full[b - 1][0] + 1))
        out[doc] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in cut)
    return out


def test_repeated_lines_match_brute_force(spark, empty):
    rng = random.Random(3)
    lines = [" ".join(f"w{rng.randrange(30)}" for _ in range(rng.choice([1, 2, 3, 5, 9]))) for _ in range(8)]
    texts = {d: "\n".join(rng.choice([*lines, "", "  "]) for _ in range(rng.randrange(14))) for d in range(60)}
    texts |= {90: None, 91: "\n".join(["a b c d e"] * 9)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")


    def worded(found):  # blank lines between deleted ones may stay
        return {doc: [x for x in (text or "").split("\n") if x.strip()] for doc, text in found.items()}

    for min_words in (6, 12):
        found = {r.doc_id: r.text for r in remove_repeated_lines(df, min_words).collect()}
        assert worded(found) == worded(_without_repeats(texts, min_words))
    assert remove_repeated_lines(empty).collect() == []


def test_mix_reaches_targets(docs, empty):
    plan = mixing_plan(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(plan) == len(TEXTS) and (plan["taken"] <= 3 * plan["size"]).all()
    for _, own in plan.groupby("source", dropna=False):
        assert own["size"].sum() == own["source_size"].iloc[0]
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
    assert plan.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(plan["size"].sum())
    again = mixing_plan(docs.repartition(3)).toPandas().set_index("doc_id")["taken"]
    assert again.sort_index().to_dict() == plan.set_index("doc_id")["taken"].sort_index().to_dict()
    assert mix_documents(docs).agg(F.sum(word_count(F.col("text")))).first()[0] == plan["taken"].sum()
    assert mix_documents(empty).collect() == []


def test_packing_is_a_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(docs, path).toPandas()
    encode = Tokenizer.from_file(path).encode
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids, at = np.array([*encode(TEXTS[doc] or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece in own.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert zlib.crc32(ids[piece.start : at].tobytes()) == piece.ids_crc32
        assert at == len(ids)
    assert set(pieces["doc_id"]) == set(TEXTS)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() == own["context"].iloc[0] <= 4096
    assert pack_documents(empty, path).collect() == []


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 256]) for i in range(200)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (304, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in [*rows, (304, [])]}
    expected = []
    for query in (i for i in vectors if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    found = [tuple(r) for r in top_k_search(table, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(found) == sorted(expected)
    assert top_k_search(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_elias_fano_successors():
    rng = np.random.default_rng(1)
    for top, n in itertools.product((5, 300, 10**6, 2**63), (1, 7, 3000)):
        values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
        asked = np.concatenate([values, rng.integers(0, top, 300, dtype=np.uint64), np.array([2**64 - 1], np.uint64)])
        packed = EliasFano(values)
        assert (packed.successor(asked) == np.searchsorted(values, asked)).all()
        assert ((packed.find(asked) >= 0) == np.isin(asked, values)).all()


def test_language_model_matches_direct_counts(docs, empty):
    def tokens(text):
        return [w for w in re.split(BLANKS, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [None]

    words, pairs, contexts = Counter(), Counter(), Counter()
    for i, text in TEXTS.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            own = tokens(text)
            words.update(own)
            pairs.update(zip(["<", *own], own))
            contexts.update(["<", *own[:-1]])
    room, prior = words.total() + len(words) + 1, language_model.STRENGTH
    for row in language_model.language_model_scores(docs).collect():
        own = tokens(TEXTS[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(words[w] > 0 for w in own), words.total())
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / room) for w in own))
        score = sum(
            math.log10((pairs[c, w] + prior * (words[w] + 1) / room) / (contexts[c] + prior)) for c, w in zip(["<", *own], own)
        )
        assert abs(row.score - score) < 1e-3 * len(own)
    assert language_model.language_model_scores(empty).collect() == []


def test_personal_data_places_and_contexts(spark, empty):
    # all numbers and addresses are invented
    texts = {
        1: None,
        2: "a@b.c_d@e.f x@y.z@q.r.s a@b..c @x.y é jo.e+1@ex-a.co.uk.",
        3: "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 1.2.3",
        4: "4111 1111 1111 1111, 4111-1111-1111-1111, 4111111111111112",
        5: "\U0001f600 +1 (499) 555-6503 +1-2 +12345678901234567",
        6: "1." * 3000,
    }
    texts |= {10 + i: f"please call me +1 499 555 01{i:02d} today" for i in range(12)}
    texts[50] = "please call me 499-555-0199 today"
    expected = {
        3: ["ip:0:7", "ip:8:15", "ip:26:38"],
        4: ["card:0:19", "card:21:40"],
        5: ["phone:2:19"],
    }
    rows = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert len(rows) == len(texts) and rows[1].spans == ""
    for doc in (3, 4, 5):
        assert rows[doc].spans.split(",") == expected[doc]
    assert rows[2].n_email == len(re.findall(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", texts[2]))
    assert rows[6].n_ip == 750
    assert rows[50].n_contextual == 1 and rows[50].n_phone == 0 and rows[50].spans == "phone:15:27"
    assert find_personal_data(empty).collect() == []


def test_found_identifiers_teach_new_contexts(spark):
    # all names and numbers are invented
    texts = [f"please write to name{i}@shop.example today" for i in range(60)]
    texts += [f"please write to member-{i:04d} today" for i in range(5)]
    # no pattern matches after these words, only members known from above
    texts += [f"the card of member-{i:04d} is here" for i in range(5)]
    long_name = "member-" + "9" * 60
    texts += [f"the card of {long_name} is here", "the card of nobody is here", "the price of part-0001 is low"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).where("n_contextual > 0").collect()}
    expected = {60 + i: "email:16:27" for i in range(5)} | {65 + i: "email:12:23" for i in range(5)}
    assert found == expected | {70: f"email:12:{12 + len(long_name)}"}


def test_clause_patterns():
    machine, lexicon = grammar(), Lexicon(frozenset(INSULTS), frozenset({"blurg"}))

    def found(text):
        return {p for p, n in zip(PATTERNS, clause_patterns(text, lexicon, lexicon.pattern(), machine)) if n}

    assert found("You are an idiot.") == {"insult addressed"}
    assert found("He is not an idiot. What scum") == {"insult denied", "insult plain"}
    assert found("They said he is a moron") == {"insult quoted"}
    assert found("What a blurgish idea") == {"insult plain"}
    assert found("A calm day.") == found("") == set()


@pytest.mark.parametrize("scores, label, least", [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, empty, scores, label, least):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = scores(documents, labels).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    assert scores(empty, labels).collect() == []
    assert len(scores(documents.limit(20), labels.limit(0)).collect()) == 20
