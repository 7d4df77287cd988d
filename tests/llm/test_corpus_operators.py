"""The corpus operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import os
import re
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailspark.llm import chat, exact_duplicates, mixing, near_duplicates, neighbour_search, pieces, repeats, secret_scan, surrogates, toxicity

ROOT = Path(__file__).resolve().parents[2]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, blanks, nulls, a very long text, and a clashing column."""
    base, long = _sentence(1, 60), _sentence(2, 30_000)
    texts = [base, base + " ", base.upper(), base + " more words", "x " + base, None, "", " \t\n", "one two", "ONE  two", long, long + " end", "é\U0001f600 漢字"]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], None, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def rows(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_duplicates.exact_duplicates(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert secret_scan.find_secrets(none).count() == 0
    assert surrogates.replace_personal_data(none, "k").count() == 0


def test_exact_duplicates(docs, rows):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates.exact_duplicates(docs).collect()}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in rows.items()}
    for i, t in bare.items():
        group = [j for j in rows if bare[j] == t]
        keep = min(group, key=lambda j: (-len(rows[j]), j))
        assert got[i] == (keep, len(group), i == keep, hashlib.sha256(t.encode()).hexdigest())


def test_fuse_filter_knows_its_keys():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64)
    for n in (0, 1, 2, 3, 100, 20_000):
        built = exact_duplicates.build_filter(keys[:n])
        assert exact_duplicates.may_contain(keys[:n], *built).all()
    assert exact_duplicates.may_contain(keys + np.uint64(1), *built).mean() < 0.01


def _components(rows: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every text, by comparing all with all."""
    sets = {}
    for i, t in rows.items():
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    links = [(i, j) for i in rows for j in rows if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    parent, before = {i: i for i in rows}, None
    while parent != before:
        before = dict(parent)
        for i, j in links:
            parent[i] = min(parent[i], parent[j])
    return {i: (len(sets[i]), parent[i]) for i in rows}


def test_near_duplicates(docs, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, length=4).collect()}
    assert got == _components(rows)


def test_near_duplicates_in_a_loose_group(spark):
    """Made-up copies of one text with 0 to 9 words changed: some are linked, many nearly."""
    base, rng, texts = _sentence(5, 150).split(), np.random.default_rng(6), {}
    for i in range(80):
        words = list(base)
        for at in rng.choice(len(words), i % 10, replace=False):
            words[at] = f"changed{i}"
        texts[i] = " ".join(words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(table, length=4).collect()}
    assert got == _components(texts)
    assert 1 < len({c for _, c in got.values()}) < 80


def test_sketch_fills_every_bin_and_estimates_similarity():
    items = np.random.default_rng(4).integers(0, 2**63, 1000).astype(np.uint64)
    for n in (1, 2, 30, 1000):
        assert near_duplicates.similarity_sketch(items[:n]).max() < 2**64 - 1
    same = near_duplicates.similarity_sketch(items[:900]) == near_duplicates.similarity_sketch(items[100:])
    assert abs(same.mean() - 0.8) < 0.12


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats(docs, rows, keep_first):
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, 50, keep_first).collect()}
    seen: dict[bytes, list] = {}
    short = {i: t.encode() for i, t in rows.items()}
    for i in sorted(short):
        for j in range(len(short[i]) - 49):
            seen.setdefault(short[i][j : j + 50], []).append((i, j))
    for i, text in short.items():
        gone = np.zeros(len(text), dtype=bool)
        for j in range(len(text) - 49):
            places = seen[text[j : j + 50]]
            if places[0] != (i, j) if keep_first else len(places) > 1:
                gone[j : j + 50] = True
        assert got[i] == np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), i


def test_mixing_meets_targets(spark):
    data = [(i, "w " * (1 + i % 17), ("a", "b", "c", None)[min(3, i % 7)]) for i in range(2000)] + [(2000, None, "a"), (2001, "", "b")]
    out = mixing.mix_sources(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()
    again = mixing.mix_sources(spark.createDataFrame(data[::-1], "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.taken for r in out} == {r.doc_id: r.taken for r in again}
    taken, target = {}, {}
    for r in out:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in out)) < 1e-3
    assert all(abs(taken[s] - target[s]) < 20 for s in taken)


def test_mixing_with_prior_rates(spark):
    # Made-up priors: half the documents are wanted three times as much.
    rows = [(i, "w w w w", "a" if i % 2 else "b", 3.0 if i % 4 < 2 else 1.0) for i in range(1000)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, wanted double"), weights=(1,), share=0.8, prior="wanted")
    rates = {r.rate for r in out.collect()}
    assert len(rates) == 2 and abs(max(rates) / min(rates) - 3) < 1e-6


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_agree_with_the_library(docs, rows, model):
    import sentencepiece

    library, loaded = sentencepiece.SentencePieceProcessor(model_file=model), pieces.load_model(model)
    out = pieces.decode_tokens(pieces.encode_texts(docs, loaded), loaded).collect()
    assert {r.doc_id: list(r.token_ids) for r in out} == {i: library.encode(t) for i, t in rows.items()}
    assert {r.doc_id: r.decoded for r in out} == rows


def test_unigram_pieces_have_the_best_score():
    names = ("▁", "a", "b", "c", "▁a", "ab", "bc", "abc", "▁ab")
    scores = (-3.0, -2.0, -2.5, -2.2, -3.1, -3.0, -3.9, -7.0, -4.6)
    made = pieces.PieceModel(names, scores, tuple(range(len(names))), (0,) * 256, pieces.UNIGRAM, {})
    encoder, score = pieces.Encoder(made), dict(zip(names, scores))

    def best(text: str) -> float:
        return max((score[text[:k]] + best(text[k:]) for k in range(1, len(text) + 1) if text[:k] in score), default=-np.inf) if text else 0.0

    for word in ("▁abc", "▁abcabc", "▁cab", "▁aabbcc", "▁bcbcab"):
        ids = np.frombuffer(encoder.encode_word(word), dtype=np.int32)
        assert "".join(names[i] for i in ids) == word
        assert sum(scores[i] for i in ids) == pytest.approx(best(word))


def test_toxicity_learns_insults_not_identities(spark):
    # Made-up labels in which one group is mentioned mostly in toxic texts.
    rng = np.random.default_rng(5)
    texts, toxic = [], []
    for i in range(2000):
        bad = i % 4 == 0
        words = {f"w{rng.integers(300)}" for _ in range(10)} | ({"scoundrel"} if bad and i % 8 else set()) | ({"muslim"} if rng.random() < (0.6 if bad else 0.1) else set())
        texts.append(words | ({"christian"} if rng.random() < 0.1 else set()))
        toxic.append(bad)
    words = ["scoundrel", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"]
    plain = toxicity.fit_classifier(texts, np.array(toxic), words, fairness=0.0).weights
    fair = toxicity.fit_classifier(texts, np.array(toxic), words, fairness=100.0).weights
    assert fair["scoundrel"] > 1
    assert fair["muslim"] - fair["christian"] < 0.3 * (plain["muslim"] - plain["christian"])


def test_toxicity_is_fair_in_word_beginnings(spark):
    # Made-up labels in which one group is mentioned mostly in toxic texts.
    rng = np.random.default_rng(6)
    toxic = np.arange(2000) % 4 == 0
    texts = [toxicity.features_of(f"{'scoundrel' if bad and i % 8 else ''} {'muslim' if rng.random() < (0.6 if bad else 0.1) else ''} {'christian' if rng.random() < 0.1 else ''}") for i, bad in enumerate(toxic)]
    words = sorted(set().union(*texts, *(toxicity.features_of(t) for t in toxicity.IDENTITY_TERMS[3])))
    gap = {}
    for fairness in (0.0, 100.0):
        weights = toxicity.fit_classifier(texts, toxic, words, fairness=fairness).weights
        gap[fairness] = sum(weights[f] for f in toxicity.features_of("muslim")) - sum(weights[f] for f in toxicity.features_of("christian"))
    assert abs(gap[100.0]) < 0.3 * gap[0.0]


def test_toxicity_on_held_out_texts(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    held = F.col("doc_id") % 5 == 0
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(~held)))
    out = scores.join(labels.where(held), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in out)
    assert np.mean([(r.score >= 0.5) == r.toxic for r in out]) > 0.9


def test_secrets(spark):
    # Made-up credentials.
    random = "q7Zr1KfX9vLm2TcWb8YpNd4HsGj6"
    text = f'é token = "abcdefghijkl" AKIA{"Q" * 14} {"0f" * 9} plainwordplainwordplain password: short {random}'
    # The models learn from the table, so it needs some ordinary long words too.
    ordinary = [(i, "internationalisation counterrevolutionaries " + "straightforwardnessmanifestation") for i in range(3, 400)]
    table = spark.createDataFrame([(1, text), (2, None), *ordinary], "doc_id long, text string")
    out = {r.doc_id: r for r in secret_scan.find_secrets(table).collect()}
    spans = {k: [text[s.start : s.end] for s in out[1][k]] for k in ("assign", "access", "hex", "random")}
    assert spans == {"assign": ['token = "abcdefghijkl'], "access": ["AKIA" + "Q" * 14], "hex": ["0f" * 9], "random": [random]}
    assert not any(out[2][k] for k in spans) and not any(out[3][k] for k in spans)


def test_short_secrets(spark, sf001):
    # Made-up keys of 16 characters without a keyword before them.
    rng = np.random.default_rng(3)
    keys = ["".join(rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"), 16)) for _ in range(200)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    table = docs.unionByName(spark.createDataFrame([(-1, " ".join(keys))], docs.schema))
    out = {r.doc_id: [s.value for s in r.random] for r in secret_scan.find_secrets(table).collect()}
    assert len(set(out.pop(-1)) & set(keys)) > 170 and sum(map(len, out.values())) < 5


def test_surrogates(spark):
    # Made-up people and numbers.
    texts = [
        "Write to Ann.Lee@mail.example.com or +1 (217) 555-0143, card 4000 1234 5678 9010.",
        "ann.lee@mail.example.com called from +1 217 555 0143; Mrs. Miller and Mr. Miller know Mrs. Miller.",
        "Nothing personal at 10:30, version 1.2.3, see page 1234.",
        None,
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(table, "key").collect()}
    assert out[2] == texts[2] and out[3] is None
    mail = re.findall(r"\S+@\S+", out[0] + " " + out[1])
    assert mail[0] == mail[1] and mail[0].lower() != "ann.lee@mail.example.com"
    phone = re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[0]).group()
    assert "0143" not in phone and re.sub(r"\D", "", phone) == re.sub(r"\D", "", re.search(r"\+1 \d{3} \d{3} \d{4}", out[1]).group())
    names = re.findall(r"(Mrs?\.) (\w+)", out[1])
    assert [t for t, _ in names] == ["Mrs.", "Mr.", "Mrs."] and names[0] == names[2] and names[0][1] != "Miller"
    again = {r.doc_id: r.text for r in surrogates.replace_personal_data(table, "key").collect()}
    assert out == again


def test_surrogates_keep_references(spark):
    # Made-up people and numbers.
    texts = [
        "Mr. John Smith met Dr. Smith. Later Smith wrote: SMITH agrees, as does John O'Brien.",
        "John Smith has +1 217 555 0143, or 217-555-0143, and +44 20 7946 0958, at home (020) 7946 0958.",
        "Cards 3782 822463 10005 and 378282246310005, due 01.02.2003 14:30. The Apache License holds.",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(table, "key").collect()}
    first, family, again, bare, loud, first2, other = re.fullmatch(r"Mr\. (\w+) (\w+) met Dr\. (\w+)\. Later (\w+) wrote: (\w+) agrees, as does (\w+) (\w+)\.", out[0]).groups()
    assert family == again == bare == loud.capitalize() != "Smith" and first == first2 != "John" and other not in ("O'Brien", family)
    us, us2, uk, uk2 = re.fullmatch(rf"{first} {family} has \+1 ([\d ]+), or ([\d-]+), and \+44 ([\d ]+), at home \(0(.+)\.", out[1]).groups()
    plain = [re.sub(r"\D", "", n) for n in (us, us2, uk, uk2)]
    assert plain[0] == plain[1] != "2175550143" and plain[2] == plain[3] != "2079460958"
    spaced, joined = re.fullmatch(r"Cards (\d{4} \d{6} \d{5}) and (\d{15}), due 01\.02\.2003 14:30\. The Apache License holds\.", out[2]).groups()
    assert spaced.replace(" ", "") == joined != "378282246310005"


def test_surrogates_leave_ordinary_words(spark):
    # Made-up people, forms and numbers.
    texts = [
        "Bill To: Jane Doe, 5 Main St. Ship To: Oslo. Bill Amount: 20. Amount due: 20.",
        "Mark Your Calendar. Your invoice is ready, and your Calendar too.",
        "Frank Discussion of prices: the discussion goes on. Discussion ends.",
        "Mrs. Alex Miller pays from DE89 3704 0044 0532 0130 00 at 2001:db8:85a3::8a2e:370:7334, 12:30:45.",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(table, "key").collect()}
    first, family = re.fullmatch(r"Bill To: (\w+) (\w+), 5 Main St\. Ship To: Oslo\. Bill Amount: 20\. Amount due: 20\.", out[0]).groups()
    assert first in surrogates.FIRST_NAMES["latin"]["f"] and family != "Doe" and out[1] == texts[1]
    assert out[2].endswith(" Discussion of prices: the discussion goes on. Discussion ends.")
    given, iban, ip = re.fullmatch(r"Mrs\. (\w+) \w+ pays from (DE\d\d(?: \d{4}){4} \d\d) at ([0-9a-f:]+), 12:30:45\.", out[3]).groups()
    assert given in surrogates.FIRST_NAMES["latin"]["n"] and "Miller" not in out[3]
    assert not iban.endswith("3704 0044 0532 0130 00") and ip.startswith("fd")


def test_surrogate_names_never_run_out(spark):
    # More names than short stand-ins, and two in a script without syllables of its own.
    names = spark.range(70_000).select(F.lit("name").alias("kind"), F.concat(F.lit("q"), F.col("id").cast("string")).alias("entity"))
    names = names.unionByName(spark.createDataFrame([("name", "պետրոսյան"), ("name", "սարգսյան")], names.schema))
    out = surrogates.assign_surrogates(names, "key")
    assert out.where("stand_in > ''").select("stand_in").distinct().count() == 70_002


def test_surrogates_are_distinct(spark):
    people = spark.range(30_000).select(F.lit("ip").alias("kind"), F.concat_ws(".", F.lit("77"), F.floor(F.col("id") / 250), F.col("id") % 250, F.lit("1")).alias("entity"))
    out = surrogates.assign_surrogates(people, "key")
    assert out.select("stand_in").distinct().count() == 30_000


def test_chat_folds_events(spark):
    # Made-up event log: streamed pieces, an edit and a regenerated answer.
    events = [
        (1, "m1", 1, "delta", "user", "Helo"), (1, "m1", 2, "edit", "user", "Hello </turn> \\<turn>"), (1, "m2", 3, "delta", "assistant", "Go a"),
        (1, "m2", 4, "delta", "assistant", "way"), (1, "m2", 5, "regenerate", "assistant", "Hi"), (1, "m2", 6, "delta", "assistant", " there"), (2, "m3", None, None, None, None),
    ]
    table = spark.createDataFrame(events, "conv_id long, message_id string, seq long, kind string, role string, text string")
    turns = chat.render_turns(chat.final_messages(table))
    read = {r.message_id: chat.read_turn(r.turn) for r in turns.collect()}
    assert read == {"m1": ("user", "Hello </turn> \\<turn>"), "m2": ("assistant", "Hi there"), "m3": ("", "")}
    digest = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert digest[1].n_turns == 2 and digest[1].loss_sha256 == hashlib.sha256(b"Hi there").hexdigest()


def test_neighbours(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    odd = [(-1, None), (-2, [0.0] * 64), (-3, [None] + [1.0] * 63), (-4, [float("nan")] * 64), (-5, [float("inf")] * 64)]
    out = neighbour_search.nearest(table.unionByName(spark.createDataFrame(odd, table.schema)), F.col("vec_id") % 20 == 0).collect()
    ids, v = zip(*((r.vec_id, r.embedding) for r in table.collect()))
    ids, v = np.array(ids), np.array(v, dtype=float)
    hits = total = 0
    for q in ids[ids % 20 == 0]:
        found = sorted((r.rank, r.vec_id, r.score) for r in out if r.query_id == q)
        products = v @ v[ids == q][0]
        products[ids == q] = -np.inf
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert all(abs(products[ids == i][0] - s) < 1e-9 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(ids[np.argsort(-products)[:20]]))
        total += 20
    assert hits >= 0.9 * total


def test_neighbour_blocks_are_bounded(spark):
    # Most vectors in one partition, as copies of one vector would be.
    placed = spark.range(60_000).select(F.col("id").alias("vec_id"), F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 16).alias("part"))
    blocks = neighbour_search.in_blocks(placed, neighbour_search.block_counts(placed)).groupBy("part", "block").count().collect()
    assert sum(r["count"] for r in blocks) == 60_000 and max(r["count"] for r in blocks) <= neighbour_search.BLOCK


def test_pipeline_drops_copies_under_one_id(spark):
    # Made-up rows: one text stored twice under one id, twice without an id, and another text under the first id.
    one, two, three = (_sentence(seed, 40) for seed in (7, 8, 9))
    table = spark.createDataFrame([(1, one), (1, one), (None, two), (None, two), (1, three), (2, one)], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        out = [(r.doc_id, r.text) for r in stage(spark, table, "").collect()]
        assert len(out) == 3 and set(out) == {(1, one), (None, two), (1, three)}


def test_pipeline_mixes_texts_under_one_id(spark):
    # Made-up rows: texts that share an id or have none, and columns with names that the stage uses itself.
    texts = [_sentence(seed, 5 + seed % 40) for seed in range(100, 140)]
    rows = [((1, None)[i % 2], t, "ab"[i % 3 == 0], i, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, key string")
    mixed = corpus_pipeline.mix(spark, table, "")
    assert mixed.columns == table.columns
    taken = Counter(r.text for r in mixed.collect())
    size = {t: len(t.split()) for t in texts}
    assert max(taken.values()) <= 2 and set(taken) <= set(texts)
    assert abs(sum(size[t] * n for t, n in taken.items()) - 1.5 * sum(size.values())) < 0.05 * sum(size.values())


def test_models_reach_executors_without_the_package(data_root, tmp_path):
    # Python workers start in a folder from which the package can't be imported.
    program = f"""
import sys
sys.path.insert(0, {str(ROOT)!r})
from mailspark.llm import conversation_repair, queries
from mailspark.session import get_spark
spark = get_spark("elsewhere", master="local[2]", conf={{"spark.checkpoint.dir": {str(tmp_path / "checkpoints")!r}}})
for query in (queries.encoded_documents, queries.document_toxicity, queries.document_phrases):
    assert query(spark, {str(data_root / "sf0.001")!r}).count()
assert queries.documents_without_repeated_windows(spark, {str(data_root / "sf0.001")!r}).count()
talk = spark.read.parquet({str(data_root / "sf0.001" / "conversations.parquet")!r})
assert conversation_repair.repair_report(talk, talk).where("repaired_sha256 is not null").count()
"""
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=environment, check=True, timeout=600)


def test_neighbours_over_many_partitions(spark, monkeypatch):
    # Made up: vectors without any structure, the hardest case, and many copies of one of them.
    monkeypatch.setattr(neighbour_search, "QUERY_GROUP", 150)
    v = np.random.default_rng(5).normal(size=(8000, 16))
    v[5000:6000] = v[5000]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    out = defaultdict(dict)
    for r in neighbour_search.nearest(table, F.col("vec_id") % 20 == 0).collect():
        out[r.query_id][r.vec_id] = r.score
    assert sorted(out) == list(range(0, 8000, 20)) and all(len(found) == 20 and q not in found for q, found in out.items())
    hits = 0
    for q, found in out.items():
        products = v @ v[q]
        products[q] = -np.inf
        hits += sum(s >= np.sort(products)[-20] - 1e-9 for s in found.values())
    assert hits >= 0.9 * 20 * len(out)
